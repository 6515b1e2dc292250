-- One current row per treatment whose medication exists.
SELECT ('0x' || substr(sha256(t.source_system || '|' || t.treatment_id), 1, 15))::BIGINT AS treatment_key,
    t.treatment_id, v.visit_key,
    ('0x' || substr(sha256(t.source_system || '|' || t.medication_name), 1, 15))::BIGINT AS medication_key,
    t.treatment_name, c.treatment_category, t.source_system, t.dosage,
    CAST(NULL AS VARCHAR) AS frequency, t.created_at
FROM (
    SELECT *,
        min(created_ts) OVER k AS created_at,
        row_number() OVER (PARTITION BY source_system, treatment_id ORDER BY updated_ts DESC NULLS LAST, file_name DESC, visit_id DESC NULLS LAST, medication_name DESC NULLS LAST, treatment_name DESC NULLS LAST, dosage DESC NULLS LAST) AS rn
    FROM typed
    WHERE treatment_id IS NOT NULL AND medication_name IS NOT NULL
    WINDOW k AS (PARTITION BY source_system, treatment_id)
) t
LEFT JOIN visit_fact v ON v.source_system = t.source_system AND v.visit_id = t.visit_id
LEFT JOIN treatment_categories c ON c.treatment_name = t.treatment_name
WHERE t.rn = 1
