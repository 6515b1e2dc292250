-- partial: ingest_date, ingest_timestamp and record_hash are open
SELECT DISTINCT hospital_id, hospital_name, hospital_address, hospital_phone, hospital_email, source_system, file_name
FROM canonical WHERE hospital_id IS NOT NULL
