-- The owner_master silver table.
SELECT * FROM owner_master
