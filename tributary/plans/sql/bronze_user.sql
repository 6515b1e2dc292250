-- partial: ingest_date, ingest_timestamp and record_hash are open
WITH users AS (
    SELECT owner_id AS user_id, 'OWNER' AS user_type, owner_first_name AS first_name, owner_last_name AS last_name,
        owner_gender AS gender, owner_dob AS dob, owner_email AS email, owner_phone AS phone,
        owner_address AS address, owner_city AS city, owner_state AS state, CAST(NULL AS VARCHAR) AS specialization,
        hospital_id, source_system, file_name
    FROM canonical
    UNION ALL
    SELECT doctor_id, 'DOCTOR', doctor_first_name, doctor_last_name, doctor_gender, doctor_dob, doctor_email,
        doctor_phone, doctor_address, doctor_city, doctor_state, doctor_specialization, hospital_id, source_system, file_name
    FROM canonical
)
SELECT DISTINCT user_id, user_type, first_name, last_name, gender,
    CASE WHEN regexp_matches(dob, '^\d{4}-\d{2}-\d{2}([ T].*)?$') THEN try_cast(substr(dob, 1, 10) AS DATE) END AS dob,
    email, phone, address, city, state, specialization, CAST(NULL AS VARCHAR) AS license_number,
    hospital_id, source_system, file_name
FROM users WHERE user_id IS NOT NULL
