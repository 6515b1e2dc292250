WITH t AS (
    SELECT t.visit_key, t.treatment_id, t.treatment_name, m.medication_name,
        row_number() OVER (PARTITION BY t.visit_key ORDER BY t.treatment_id DESC) AS rn
    FROM treatment_fact t LEFT JOIN medication_master m ON m.medication_key = t.medication_key
    WHERE t.visit_key IS NOT NULL
),
i AS (
    SELECT visit_key, invoice_id, invoice_amount, tax_amount, discount_amount, payment_status,
        row_number() OVER (PARTITION BY visit_key ORDER BY invoice_id DESC) AS rn
    FROM invoice_fact WHERE visit_key IS NOT NULL
)
SELECT v.source_system, v.visit_id, v.visit_date, h.hospital_id, h.hospital_name, p.pet_id, p.pet_name, p.species,
    o.owner_id,
    CASE WHEN o.first_name IS NOT NULL OR o.last_name IS NOT NULL THEN concat_ws(' ', o.first_name, o.last_name) END AS owner_name,
    d.doctor_id, d.doctor_name, t.treatment_id, t.treatment_name, t.medication_name, i.invoice_id,
    i.invoice_amount::DECIMAL(18, 2) AS invoice_amount, i.tax_amount::DECIMAL(18, 2) AS tax_amount,
    i.discount_amount::DECIMAL(18, 2) AS discount_amount, i.payment_status
FROM visit_fact v
LEFT JOIN pet_master p ON p.pet_key = v.pet_key
LEFT JOIN owner_master o ON o.owner_key = p.owner_key
LEFT JOIN doctor_master d ON d.doctor_key = v.doctor_key
LEFT JOIN hospital_master h ON h.hospital_key = v.hospital_key
LEFT JOIN t ON t.visit_key = v.visit_key AND t.rn = 1
LEFT JOIN i ON i.visit_key = v.visit_key AND i.rn = 1
