-- One current row per dated visit whose doctor and hospital exist.
SELECT ('0x' || substr(sha256(v.source_system || '|' || v.visit_id), 1, 15))::BIGINT AS visit_key,
    v.visit_id, v.visit_d AS visit_date, p.pet_key,
    ('0x' || substr(sha256(v.source_system || '|' || v.doctor_id), 1, 15))::BIGINT AS doctor_key,
    ('0x' || substr(sha256(v.source_system || '|' || v.hospital_id), 1, 15))::BIGINT AS hospital_key,
    v.appointment_type, v.visit_reason, v.diagnosis_code, v.diagnosis_description,
    v.source_system, v.created_at, v.updated_at
FROM (
    SELECT *,
        min(created_ts) OVER k AS created_at,
        max(updated_ts) OVER k AS updated_at,
        row_number() OVER (PARTITION BY source_system, visit_id ORDER BY updated_ts DESC NULLS LAST, file_name DESC, visit_d DESC NULLS LAST, pet_id DESC NULLS LAST, doctor_id DESC NULLS LAST, hospital_id DESC NULLS LAST, appointment_type DESC NULLS LAST, visit_reason DESC NULLS LAST, diagnosis_code DESC NULLS LAST, diagnosis_description DESC NULLS LAST) AS rn
    FROM typed t
    WHERE visit_id IS NOT NULL AND visit_d IS NOT NULL
      AND EXISTS (SELECT 1 FROM doctor_master d WHERE d.source_system = t.source_system AND d.doctor_id = t.doctor_id)
      AND EXISTS (SELECT 1 FROM hospital_master h WHERE h.source_system = t.source_system AND h.hospital_id = t.hospital_id)
    WINDOW k AS (PARTITION BY source_system, visit_id)
) v
LEFT JOIN pet_master p ON p.source_system = v.source_system AND p.pet_id = v.pet_id
WHERE v.rn = 1
