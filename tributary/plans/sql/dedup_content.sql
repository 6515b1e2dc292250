-- One row per distinct content within a file (NULLs equal).
SELECT DISTINCT visit_id, visit_date, hospital_id, hospital_name, hospital_address, hospital_phone, hospital_email, pet_id, pet_name, species, breed, gender, birth_date, weight_kg, microchip_number, owner_id, owner_first_name, owner_last_name, owner_gender, owner_dob, owner_phone, owner_email, owner_address, owner_city, owner_state, doctor_id, doctor_first_name, doctor_last_name, doctor_gender, doctor_dob, doctor_phone, doctor_email, doctor_address, doctor_city, doctor_state, doctor_specialization, appointment_type, diagnosis_code, diagnosis_description, treatment_id, treatment_name, medication_name, dosage, invoice_id, invoice_amount, tax_amount, discount_amount, payment_method, payment_status, insurance_provider, created_timestamp, updated_timestamp, source_system, file_name
FROM canonical
