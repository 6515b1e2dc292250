-- The hospital_master silver table.
SELECT * FROM hospital_master
