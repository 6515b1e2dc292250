WITH ids AS (
    SELECT 'hospital' AS entity, source_system, hospital_id AS business_id FROM canonical
    UNION ALL SELECT 'owner', source_system, owner_id FROM canonical
    UNION ALL SELECT 'pet', source_system, pet_id FROM canonical
    UNION ALL SELECT 'doctor', source_system, doctor_id FROM canonical
    UNION ALL SELECT 'visit', source_system, visit_id FROM canonical
    UNION ALL SELECT 'treatment', source_system, treatment_id FROM canonical
    UNION ALL SELECT 'invoice', source_system, invoice_id FROM canonical
    UNION ALL SELECT 'medication', source_system, medication_name FROM canonical
)
SELECT DISTINCT entity, source_system, business_id,
    ('0x' || substr(sha256(source_system || '|' || business_id), 1, 15))::BIGINT AS surrogate
FROM ids WHERE business_id IS NOT NULL
