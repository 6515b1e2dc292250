SELECT 'visit_fact' AS table_name, 'pet_key' AS column_name, count(*)::BIGINT AS rows,
    (count(*) FILTER (WHERE f.pet_key IS NULL))::BIGINT AS null_keys,
    (count(*) FILTER (WHERE f.pet_key IS NOT NULL AND f.pet_key NOT IN (SELECT pet_key FROM pet_master)))::BIGINT AS dangling
FROM visit_fact f
UNION ALL
SELECT 'visit_fact', 'doctor_key', count(*), count(*) FILTER (WHERE doctor_key IS NULL),
    count(*) FILTER (WHERE doctor_key IS NOT NULL AND doctor_key NOT IN (SELECT doctor_key FROM doctor_master)) FROM visit_fact
UNION ALL
SELECT 'visit_fact', 'hospital_key', count(*), count(*) FILTER (WHERE hospital_key IS NULL),
    count(*) FILTER (WHERE hospital_key IS NOT NULL AND hospital_key NOT IN (SELECT hospital_key FROM hospital_master)) FROM visit_fact
UNION ALL
SELECT 'treatment_fact', 'visit_key', count(*), count(*) FILTER (WHERE visit_key IS NULL),
    count(*) FILTER (WHERE visit_key IS NOT NULL AND visit_key NOT IN (SELECT visit_key FROM visit_fact)) FROM treatment_fact
UNION ALL
SELECT 'treatment_fact', 'medication_key', count(*), count(*) FILTER (WHERE medication_key IS NULL),
    count(*) FILTER (WHERE medication_key IS NOT NULL AND medication_key NOT IN (SELECT medication_key FROM medication_master)) FROM treatment_fact
UNION ALL
SELECT 'invoice_fact', 'visit_key', count(*), count(*) FILTER (WHERE visit_key IS NULL),
    count(*) FILTER (WHERE visit_key IS NOT NULL AND visit_key NOT IN (SELECT visit_key FROM visit_fact)) FROM invoice_fact
UNION ALL
SELECT 'pet_master', 'owner_key', count(*), count(*) FILTER (WHERE owner_key IS NULL),
    count(*) FILTER (WHERE owner_key IS NOT NULL AND owner_key NOT IN (SELECT owner_key FROM owner_master)) FROM pet_master
