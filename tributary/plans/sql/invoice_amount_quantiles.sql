-- partial: percentiles are estimates; this states the exact sorted amounts they come from
SELECT hospital_key, count(*)::BIGINT AS invoices, list(invoice_amount::DOUBLE ORDER BY invoice_amount) AS amounts
FROM counted GROUP BY hospital_key
