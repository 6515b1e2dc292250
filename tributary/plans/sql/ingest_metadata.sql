-- partial: ingest_timestamp and ingest_date are the run clock
SELECT * EXCLUDE (landing_file), 'hospital_a' AS source_system, regexp_extract(landing_file, '([^/]+)$', 1) AS file_name
FROM hospital_a_export
