WITH typed_rows AS (SELECT * FROM typed),
landed AS (
    SELECT source_system, count(*) AS landed,
        count(*) FILTER (WHERE hospital_id IS NULL) AS n_hospital,
        count(*) FILTER (WHERE pet_id IS NULL) AS n_pet,
        count(*) FILTER (WHERE visit_id IS NULL) AS n_visit,
        count(*) FILTER (WHERE invoice_id IS NULL) AS n_invoice
    FROM canonical GROUP BY source_system
),
kept AS (
    SELECT source_system, 'hospital' AS entity, count(*) AS kept FROM (
        SELECT DISTINCT source_system, file_name, hospital_id, hospital_name, hospital_address, hospital_phone, hospital_email
        FROM canonical WHERE hospital_id IS NOT NULL) GROUP BY ALL
    UNION ALL
    SELECT source_system, 'pet', count(*) FROM (
        SELECT DISTINCT source_system, file_name, pet_id, owner_id, hospital_id, pet_name, species, breed, gender,
            birth_d, try_cast(weight_kg AS DOUBLE), microchip_number
        FROM typed WHERE pet_id IS NOT NULL) GROUP BY ALL
    UNION ALL
    SELECT source_system, 'visit', count(*) FROM (
        SELECT DISTINCT source_system, file_name, visit_id, pet_id, doctor_id, hospital_id, visit_d, appointment_type,
            diagnosis_code, diagnosis_description, treatment_id, treatment_name, medication_name, dosage
        FROM typed WHERE visit_id IS NOT NULL) GROUP BY ALL
    UNION ALL
    SELECT source_system, 'invoice', count(*) FROM (
        SELECT DISTINCT source_system, file_name, invoice_id, visit_id, hospital_id, amount_d,
            try_cast(tax_amount AS DECIMAL(18, 2)), try_cast(discount_amount AS DECIMAL(18, 2)),
            payment_method, payment_status, insurance_provider
        FROM typed WHERE invoice_id IS NOT NULL) GROUP BY ALL
),
long AS (
    SELECT source_system, landed, 'hospital' AS entity, n_hospital AS null_key FROM landed
    UNION ALL SELECT source_system, landed, 'pet', n_pet FROM landed
    UNION ALL SELECT source_system, landed, 'visit', n_visit FROM landed
    UNION ALL SELECT source_system, landed, 'invoice', n_invoice FROM landed
)
SELECT l.source_system, l.entity, l.landed::BIGINT AS landed, l.null_key::BIGINT AS null_key,
    coalesce(k.kept, 0)::BIGINT AS kept, (l.landed - l.null_key - coalesce(k.kept, 0))::BIGINT AS repeats
FROM long l LEFT JOIN kept k ON k.source_system = l.source_system AND k.entity = l.entity
