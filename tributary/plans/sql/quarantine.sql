-- partial: rejected_timestamp is the run clock
WITH rows AS (
    SELECT DISTINCT visit_id, visit_date, hospital_id, hospital_name, hospital_address, hospital_phone, hospital_email, pet_id, pet_name, species, breed, gender, birth_date, weight_kg, microchip_number, owner_id, owner_first_name, owner_last_name, owner_gender, owner_dob, owner_phone, owner_email, owner_address, owner_city, owner_state, doctor_id, doctor_first_name, doctor_last_name, doctor_gender, doctor_dob, doctor_phone, doctor_email, doctor_address, doctor_city, doctor_state, doctor_specialization, appointment_type, diagnosis_code, diagnosis_description, treatment_id, treatment_name, medication_name, dosage, invoice_id, invoice_amount, tax_amount, discount_amount, payment_method, payment_status, insurance_provider, created_timestamp, updated_timestamp, source_system, file_name FROM canonical
),
checks AS (
    SELECT source_system, 'pet_master' AS rejected_from_table, pet_id AS bad_record_id,
        list_filter([CASE WHEN pet_id IS NULL THEN 'pet_id_not_null' END,
                     CASE WHEN pet_name IS NULL THEN 'pet_name_not_null' END], lambda x: x IS NOT NULL) AS failed, r AS raw
    FROM rows r
    UNION ALL
    SELECT source_system, 'owner_master', owner_id,
        list_filter([CASE WHEN owner_id IS NULL THEN 'owner_id_not_null' END,
                     CASE WHEN NOT (owner_email IS NULL OR contains(owner_email, '@')) THEN 'owner_email_valid' END], lambda x: x IS NOT NULL), r
    FROM rows r
    UNION ALL
    SELECT source_system, 'visit_fact', visit_id,
        list_filter([CASE WHEN (CASE WHEN regexp_matches(visit_date, '^\d{4}-\d{2}-\d{2}([ T].*)?$') THEN try_cast(substr(visit_date, 1, 10) AS DATE) END) IS NULL THEN 'visit_date_not_null' END,
                     CASE WHEN doctor_id IS NULL THEN 'doctor_exists' END,
                     CASE WHEN hospital_id IS NULL THEN 'hospital_exists' END], lambda x: x IS NOT NULL), r
    FROM rows r
    UNION ALL
    SELECT source_system, 'treatment_fact', treatment_id,
        list_filter([CASE WHEN medication_name IS NULL THEN 'medication_exists' END], lambda x: x IS NOT NULL), r
    FROM rows r
    UNION ALL
    SELECT source_system, 'invoice_fact', invoice_id,
        list_filter([CASE WHEN NOT coalesce(try_cast(invoice_amount AS DECIMAL(18, 2)) > 0, false) THEN 'invoice_amount_positive' END], lambda x: x IS NOT NULL), r
    FROM rows r
)
SELECT source_system, rejected_from_table, bad_record_id, array_to_string(failed, ', ') AS error_reason,
    to_json(struct_pack(visit_id := visit_id, visit_date := visit_date, hospital_id := hospital_id, hospital_name := hospital_name, hospital_address := hospital_address, hospital_phone := hospital_phone, hospital_email := hospital_email, pet_id := pet_id, pet_name := pet_name, species := species, breed := breed, gender := gender, birth_date := birth_date, weight_kg := weight_kg, microchip_number := microchip_number, owner_id := owner_id, owner_first_name := owner_first_name, owner_last_name := owner_last_name, owner_gender := owner_gender, owner_dob := owner_dob, owner_phone := owner_phone, owner_email := owner_email, owner_address := owner_address, owner_city := owner_city, owner_state := owner_state, doctor_id := doctor_id, doctor_first_name := doctor_first_name, doctor_last_name := doctor_last_name, doctor_gender := doctor_gender, doctor_dob := doctor_dob, doctor_phone := doctor_phone, doctor_email := doctor_email, doctor_address := doctor_address, doctor_city := doctor_city, doctor_state := doctor_state, doctor_specialization := doctor_specialization, appointment_type := appointment_type, diagnosis_code := diagnosis_code, diagnosis_description := diagnosis_description, treatment_id := treatment_id, treatment_name := treatment_name, medication_name := medication_name, dosage := dosage, invoice_id := invoice_id, invoice_amount := invoice_amount, tax_amount := tax_amount, discount_amount := discount_amount, payment_method := payment_method, payment_status := payment_status, insurance_provider := insurance_provider, created_timestamp := created_timestamp, updated_timestamp := updated_timestamp)) AS raw_data
FROM (SELECT source_system, rejected_from_table, bad_record_id, failed, raw.* FROM checks)
WHERE len(failed) > 0
