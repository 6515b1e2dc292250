-- partial: ingest_date, ingest_timestamp and record_hash are open
SELECT DISTINCT visit_id, pet_id, doctor_id, hospital_id, visit_d AS visit_date, CAST(NULL AS TIMESTAMP) AS visit_time,
    appointment_type, diagnosis_code, diagnosis_description, CAST(NULL AS VARCHAR) AS treatment_notes,
    CAST(NULL AS VARCHAR) AS visit_status, treatment_id, treatment_name, medication_name, dosage, source_system, file_name
FROM typed WHERE visit_id IS NOT NULL
