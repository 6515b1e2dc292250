-- The visit_fact silver table.
SELECT * FROM visit_fact
