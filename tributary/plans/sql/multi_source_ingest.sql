-- partial: ingest_date, ingest_timestamp and record_hash include the run clock
SELECT * EXCLUDE (landing_file) FROM canonical
