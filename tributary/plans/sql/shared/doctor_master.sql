-- One current row per (source, doctor) with a display name.
SELECT ('0x' || substr(sha256(source_system || '|' || doctor_id), 1, 15))::BIGINT AS doctor_key,
    doctor_id,
    CASE WHEN doctor_first_name IS NOT NULL OR doctor_last_name IS NOT NULL
         THEN concat_ws(' ', doctor_first_name, doctor_last_name) ELSE physician_name END AS doctor_name,
    doctor_specialization AS specialization, source_system, created_at, updated_at
FROM (
    SELECT *,
        min(created_ts) OVER k AS created_at,
        max(updated_ts) OVER k AS updated_at,
        row_number() OVER (PARTITION BY source_system, doctor_id ORDER BY updated_ts DESC NULLS LAST, file_name DESC, doctor_first_name DESC NULLS LAST, doctor_last_name DESC NULLS LAST, physician_name DESC NULLS LAST, doctor_specialization DESC NULLS LAST) AS rn
    FROM typed WHERE doctor_id IS NOT NULL
    WINDOW k AS (PARTITION BY source_system, doctor_id)
) WHERE rn = 1
