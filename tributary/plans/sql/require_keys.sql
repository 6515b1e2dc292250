-- Rows whose keys (visit_id, pet_id) are both present; copies kept.
SELECT source_system, landing_file, visit_id, pet_id, owner_id
FROM canonical WHERE visit_id IS NOT NULL AND pet_id IS NOT NULL
