-- partial: ingest_date, ingest_timestamp and record_hash are open
SELECT DISTINCT invoice_id, visit_id, hospital_id, CAST(NULL AS DATE) AS invoice_date, amount_d AS invoice_amount,
    try_cast(tax_amount AS DECIMAL(18, 2)) AS tax_amount, try_cast(discount_amount AS DECIMAL(18, 2)) AS discount_amount,
    CAST(NULL AS DECIMAL(18, 2)) AS net_amount, payment_method, payment_status, insurance_provider, source_system, file_name
FROM typed WHERE invoice_id IS NOT NULL
