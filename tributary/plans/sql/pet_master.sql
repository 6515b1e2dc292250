-- The pet_master silver table.
SELECT * FROM pet_master
