-- One current row per invoice with a positive amount.
SELECT ('0x' || substr(sha256(i.source_system || '|' || i.invoice_id), 1, 15))::BIGINT AS invoice_key,
    i.invoice_id, v.visit_key,
    try_cast(i.invoice_amount AS DECIMAL(10, 2)) AS invoice_amount,
    try_cast(i.tax_amount AS DECIMAL(10, 2)) AS tax_amount,
    try_cast(i.discount_amount AS DECIMAL(10, 2)) AS discount_amount,
    i.payment_method, i.payment_status, i.source_system, i.created_at
FROM (
    SELECT *,
        min(created_ts) OVER k AS created_at,
        row_number() OVER (PARTITION BY source_system, invoice_id ORDER BY updated_ts DESC NULLS LAST, file_name DESC, visit_id DESC NULLS LAST, try_cast(invoice_amount AS DECIMAL(10, 2)) DESC NULLS LAST, try_cast(tax_amount AS DECIMAL(10, 2)) DESC NULLS LAST, try_cast(discount_amount AS DECIMAL(10, 2)) DESC NULLS LAST, payment_method DESC NULLS LAST, payment_status DESC NULLS LAST) AS rn
    FROM typed
    WHERE invoice_id IS NOT NULL AND amount_d > 0
    WINDOW k AS (PARTITION BY source_system, invoice_id)
) i
LEFT JOIN visit_fact v ON v.source_system = i.source_system AND v.visit_id = i.visit_id
WHERE i.rn = 1
