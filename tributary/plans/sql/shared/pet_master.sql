-- One current row per (source, pet) from rows passing the pet rules, linked to its owner.
SELECT ('0x' || substr(sha256(p.source_system || '|' || p.pet_id), 1, 15))::BIGINT AS pet_key,
    p.pet_id, p.pet_name, p.species, p.breed, p.gender,
    CASE WHEN regexp_matches(p.birth_date, '^\d{4}-\d{2}-\d{2}([ T].*)?$') THEN try_cast(substr(p.birth_date, 1, 10) AS DATE) END AS birth_date,
    try_cast(p.weight_kg AS DECIMAL(5, 2)) AS weight_kg,
    p.microchip_number, o.owner_key, p.source_system, p.created_at, p.updated_at
FROM (
    SELECT *,
        min(created_ts) OVER k AS created_at,
        max(updated_ts) OVER k AS updated_at,
        row_number() OVER (PARTITION BY source_system, pet_id ORDER BY updated_ts DESC NULLS LAST, file_name DESC, pet_name DESC NULLS LAST, species DESC NULLS LAST, breed DESC NULLS LAST, gender DESC NULLS LAST, birth_d DESC NULLS LAST, try_cast(weight_kg AS DECIMAL(5, 2)) DESC NULLS LAST, microchip_number DESC NULLS LAST, owner_id DESC NULLS LAST) AS rn
    FROM typed
    WHERE pet_id IS NOT NULL AND pet_name IS NOT NULL
    WINDOW k AS (PARTITION BY source_system, pet_id)
) p
LEFT JOIN owner_master o ON o.owner_key = ('0x' || substr(sha256(p.source_system || '|' || p.owner_id), 1, 15))::BIGINT
WHERE p.rn = 1
