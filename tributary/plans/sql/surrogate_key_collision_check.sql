WITH ids AS (
    SELECT 'hospital' AS entity, source_system, hospital_id AS business_id FROM canonical
    UNION ALL SELECT 'owner', source_system, owner_id FROM canonical
    UNION ALL SELECT 'pet', source_system, pet_id FROM canonical
    UNION ALL SELECT 'doctor', source_system, doctor_id FROM canonical
    UNION ALL SELECT 'visit', source_system, visit_id FROM canonical
    UNION ALL SELECT 'treatment', source_system, treatment_id FROM canonical
    UNION ALL SELECT 'invoice', source_system, invoice_id FROM canonical
    UNION ALL SELECT 'medication', source_system, medication_name FROM canonical
),
keys AS (
    SELECT DISTINCT entity, source_system, business_id,
        ('0x' || substr(sha256(source_system || '|' || business_id), 1, 15))::BIGINT AS surrogate
    FROM ids WHERE business_id IS NOT NULL
),
per_key AS (SELECT entity, surrogate, count(*) AS pairs FROM keys GROUP BY ALL),
entities AS (SELECT unnest(['hospital', 'owner', 'pet', 'doctor', 'visit', 'treatment', 'invoice', 'medication']) AS entity)
SELECT e.entity, coalesce(sum(pairs), 0)::BIGINT AS business_keys, count(p.surrogate)::BIGINT AS distinct_surrogates,
    (count(*) FILTER (WHERE pairs > 1))::BIGINT AS colliding, (count(*) FILTER (WHERE pairs > 1)) = 0 AS ok
FROM entities e LEFT JOIN per_key p ON p.entity = e.entity
GROUP BY e.entity
