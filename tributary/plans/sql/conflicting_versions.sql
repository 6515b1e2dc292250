WITH v AS (
    SELECT 'owner' AS entity, source_system, owner_id AS id,
        to_json([owner_first_name, owner_last_name, owner_phone, owner_email, owner_address, owner_city, owner_state]) AS attrs, updated_ts
    FROM typed WHERE owner_id IS NOT NULL
    UNION ALL
    SELECT 'pet', source_system, pet_id,
        to_json([pet_name, species, breed, gender, birth_date, weight_kg, microchip_number]), updated_ts
    FROM typed WHERE pet_id IS NOT NULL
    UNION ALL
    SELECT 'visit', source_system, visit_id, to_json([visit_date, hospital_id, hospital_name, hospital_address, hospital_phone, hospital_email, pet_id, pet_name, species, breed, gender, birth_date, weight_kg, microchip_number, owner_id, owner_first_name, owner_last_name, owner_gender, owner_dob, owner_phone, owner_email, owner_address, owner_city, owner_state, doctor_id, doctor_first_name, doctor_last_name, doctor_gender, doctor_dob, doctor_phone, doctor_email, doctor_address, doctor_city, doctor_state, doctor_specialization, appointment_type, diagnosis_code, diagnosis_description, treatment_id, treatment_name, medication_name, dosage, invoice_id, invoice_amount, tax_amount, discount_amount, payment_method, payment_status, insurance_provider, created_timestamp, updated_timestamp]), updated_ts
    FROM typed WHERE visit_id IS NOT NULL
)
SELECT entity, source_system, id, count(DISTINCT attrs)::BIGINT AS versions, count(*)::BIGINT AS rows,
    min(updated_ts) AS first_seen, max(updated_ts) AS last_seen
FROM v GROUP BY entity, source_system, id HAVING count(DISTINCT attrs) >= 2
