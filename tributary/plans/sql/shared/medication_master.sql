-- Distinct medication names per source.
SELECT ('0x' || substr(sha256(source_system || '|' || medication_name), 1, 15))::BIGINT AS medication_key,
    medication_name AS medication_id, medication_name, source_system,
    min(created_ts) AS created_at, max(updated_ts) AS updated_at
FROM typed WHERE medication_name IS NOT NULL
GROUP BY source_system, medication_name
