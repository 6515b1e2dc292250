-- The treatment_fact silver table.
SELECT * FROM treatment_fact
