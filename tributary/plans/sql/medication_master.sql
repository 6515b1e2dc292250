-- The medication_master silver table.
SELECT * FROM medication_master
