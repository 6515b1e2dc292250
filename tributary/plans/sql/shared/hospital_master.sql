-- One current row per (source, hospital): latest = greatest updated_ts, then file_name.
SELECT ('0x' || substr(sha256(source_system || '|' || hospital_id), 1, 15))::BIGINT AS hospital_key,
    hospital_id, hospital_name, source_system, created_at, updated_at
FROM (
    SELECT *,
        min(created_ts) OVER k AS created_at,
        max(updated_ts) OVER k AS updated_at,
        row_number() OVER (PARTITION BY source_system, hospital_id ORDER BY updated_ts DESC NULLS LAST, file_name DESC, hospital_name DESC NULLS LAST) AS rn
    FROM typed WHERE hospital_id IS NOT NULL
    WINDOW k AS (PARTITION BY source_system, hospital_id)
) WHERE rn = 1
