WITH owners AS (
    SELECT DISTINCT source_system, owner_id FROM typed
    WHERE owner_id IS NOT NULL AND (owner_email IS NULL OR contains(owner_email, '@'))
)
SELECT c.source_system, c.landing_file, c.visit_id, p.pet_key, d.doctor_key, h.hospital_key,
    CASE WHEN o.owner_id IS NOT NULL THEN ('0x' || substr(sha256(c.source_system || '|' || c.owner_id), 1, 15))::BIGINT END AS owner_key
FROM canonical c
LEFT JOIN pet_master p ON p.source_system = c.source_system AND p.pet_id = c.pet_id
LEFT JOIN doctor_master d ON d.source_system = c.source_system AND d.doctor_id = c.doctor_id
LEFT JOIN hospital_master h ON h.source_system = c.source_system AND h.hospital_id = c.hospital_id
LEFT JOIN owners o ON o.source_system = c.source_system AND o.owner_id = c.owner_id
