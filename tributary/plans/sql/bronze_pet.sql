-- partial: ingest_date, ingest_timestamp and record_hash are open
SELECT DISTINCT pet_id, owner_id AS user_id, hospital_id, pet_name, species, breed, gender, birth_d AS birth_date,
    try_cast(weight_kg AS DOUBLE) AS weight, microchip_number, source_system, file_name
FROM typed WHERE pet_id IS NOT NULL
