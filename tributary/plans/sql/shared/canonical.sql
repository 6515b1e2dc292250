-- Canonical rows of every enabled source: each export unpivoted to (column, value), renamed
-- through dialect_columns (unlisted columns keep their names), and pivoted back.
SELECT
    visit_id,
    visit_date,
    hospital_id,
    hospital_name,
    hospital_address,
    hospital_phone,
    hospital_email,
    pet_id,
    pet_name,
    species,
    breed,
    gender,
    birth_date,
    weight_kg,
    microchip_number,
    owner_id,
    owner_first_name,
    owner_last_name,
    owner_gender,
    owner_dob,
    owner_phone,
    owner_email,
    owner_address,
    owner_city,
    owner_state,
    doctor_id,
    doctor_first_name,
    doctor_last_name,
    doctor_gender,
    doctor_dob,
    doctor_phone,
    doctor_email,
    doctor_address,
    doctor_city,
    doctor_state,
    doctor_specialization,
    appointment_type,
    diagnosis_code,
    diagnosis_description,
    treatment_id,
    treatment_name,
    medication_name,
    dosage,
    invoice_id,
    invoice_amount,
    tax_amount,
    discount_amount,
    payment_method,
    payment_status,
    insurance_provider,
    created_timestamp,
    updated_timestamp,
    physician_name,
    visit_reason,    landing_file,
    src AS source_system,
    regexp_extract(landing_file, '([^/]+)$', 1) AS file_name
FROM (
    PIVOT (
        SELECT l.src, l.rid, l.landing_file, coalesce(d.canonical_column, l.source_column) AS name, l.val
        FROM (
            (UNPIVOT (SELECT 'hospital_a' AS src, row_number() OVER () AS rid, * FROM hospital_a_export)
                ON COLUMNS(* EXCLUDE (src, rid, landing_file)) INTO NAME source_column VALUE val)
            UNION ALL BY NAME
            (UNPIVOT (SELECT 'hospital_b' AS src, row_number() OVER () AS rid, * FROM hospital_b_export)
                ON COLUMNS(* EXCLUDE (src, rid, landing_file)) INTO NAME source_column VALUE val)
            UNION ALL BY NAME
            (UNPIVOT (SELECT 'hospital_c' AS src, row_number() OVER () AS rid, * FROM hospital_c_export)
                ON COLUMNS(* EXCLUDE (src, rid, landing_file)) INTO NAME source_column VALUE val)
            UNION ALL BY NAME
            (UNPIVOT (SELECT 'hospital_d' AS src, row_number() OVER () AS rid, * FROM hospital_d_export)
                ON COLUMNS(* EXCLUDE (src, rid, landing_file)) INTO NAME source_column VALUE val)
            UNION ALL BY NAME
            (UNPIVOT (SELECT 'hospital_e' AS src, row_number() OVER () AS rid, * FROM hospital_e_export)
                ON COLUMNS(* EXCLUDE (src, rid, landing_file)) INTO NAME source_column VALUE val)
        ) l
        LEFT JOIN (SELECT DISTINCT source_name, source_column, canonical_column FROM dialect_columns) d
            ON d.source_name = l.src AND d.source_column = l.source_column
    ) ON name IN ('visit_id', 'visit_date', 'hospital_id', 'hospital_name', 'hospital_address', 'hospital_phone', 'hospital_email', 'pet_id', 'pet_name', 'species', 'breed', 'gender', 'birth_date', 'weight_kg', 'microchip_number', 'owner_id', 'owner_first_name', 'owner_last_name', 'owner_gender', 'owner_dob', 'owner_phone', 'owner_email', 'owner_address', 'owner_city', 'owner_state', 'doctor_id', 'doctor_first_name', 'doctor_last_name', 'doctor_gender', 'doctor_dob', 'doctor_phone', 'doctor_email', 'doctor_address', 'doctor_city', 'doctor_state', 'doctor_specialization', 'appointment_type', 'diagnosis_code', 'diagnosis_description', 'treatment_id', 'treatment_name', 'medication_name', 'dosage', 'invoice_id', 'invoice_amount', 'tax_amount', 'discount_amount', 'payment_method', 'payment_status', 'insurance_provider', 'created_timestamp', 'updated_timestamp', 'physician_name', 'visit_reason') USING first(val) GROUP BY src, rid, landing_file
) p
WHERE src IN (SELECT source_name FROM source_registry WHERE enabled)
