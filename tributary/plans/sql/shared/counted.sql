-- Counted invoices: those whose visit is in visit_fact, with the visit's attributes.
SELECT i.*, v.visit_date, v.hospital_key, v.doctor_key, v.pet_key
FROM invoice_fact i JOIN visit_fact v ON v.visit_key = i.visit_key
