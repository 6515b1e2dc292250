-- One current row per (source, owner) from rows passing the owner rules.
SELECT ('0x' || substr(sha256(source_system || '|' || owner_id), 1, 15))::BIGINT AS owner_key,
    owner_id, owner_first_name AS first_name, owner_last_name AS last_name, owner_phone AS phone,
    owner_email AS email, owner_address AS address, owner_city AS city, owner_state AS state,
    CAST(NULL AS VARCHAR) AS zip_code, source_system, created_at, updated_at
FROM (
    SELECT *,
        min(created_ts) OVER k AS created_at,
        max(updated_ts) OVER k AS updated_at,
        row_number() OVER (PARTITION BY source_system, owner_id ORDER BY updated_ts DESC NULLS LAST, file_name DESC, owner_first_name DESC NULLS LAST, owner_last_name DESC NULLS LAST, owner_phone DESC NULLS LAST, owner_email DESC NULLS LAST, owner_address DESC NULLS LAST, owner_city DESC NULLS LAST, owner_state DESC NULLS LAST) AS rn
    FROM typed
    WHERE owner_id IS NOT NULL AND (owner_email IS NULL OR contains(owner_email, '@'))
    WINDOW k AS (PARTITION BY source_system, owner_id)
) WHERE rn = 1
