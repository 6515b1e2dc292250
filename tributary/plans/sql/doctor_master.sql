-- The doctor_master silver table.
SELECT * FROM doctor_master
