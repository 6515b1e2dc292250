-- An OWNER row and a DOCTOR row per canonical row.
SELECT owner_id AS user_id, 'OWNER' AS user_type, owner_first_name AS first_name, owner_last_name AS last_name,
    owner_gender AS gender, owner_dob AS dob, owner_email AS email, owner_phone AS phone,
    owner_address AS address, owner_city AS city, owner_state AS state, CAST(NULL AS VARCHAR) AS specialization,
    hospital_id, source_system, file_name
FROM canonical
UNION ALL
SELECT doctor_id, 'DOCTOR', doctor_first_name, doctor_last_name, doctor_gender, doctor_dob, doctor_email,
    doctor_phone, doctor_address, doctor_city, doctor_state, doctor_specialization, hospital_id, source_system, file_name
FROM canonical
