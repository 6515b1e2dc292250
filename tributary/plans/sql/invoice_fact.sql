-- The invoice_fact silver table.
SELECT * FROM invoice_fact
