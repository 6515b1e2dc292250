-- Every month's tables rebuilt from the files landed by its close, five days after its end.
WITH months AS (
    SELECT DISTINCT date_trunc('month', visit_d)::DATE AS month FROM typed WHERE visit_d IS NOT NULL
),
landed AS (
    SELECT m.month, t.*
    FROM typed t JOIN months m
      ON try_cast(regexp_extract(t.landing_file, '/(\d{4}-\d{2}-\d{2})/[^/]+$', 1) AS DATE) <= last_day(m.month) + 5
),
closed_visits AS (
    SELECT month, source_system, visit_id, visit_d, hospital_id FROM landed
    WHERE visit_id IS NOT NULL AND visit_d IS NOT NULL AND doctor_id IS NOT NULL AND hospital_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY month, source_system, visit_id ORDER BY updated_ts DESC NULLS LAST, file_name DESC, visit_d DESC NULLS LAST, pet_id DESC NULLS LAST, doctor_id DESC NULLS LAST, hospital_id DESC NULLS LAST) = 1
),
closed_bills AS (
    SELECT month, source_system, visit_id, try_cast(invoice_amount AS DECIMAL(10, 2)) AS amount FROM landed
    WHERE invoice_id IS NOT NULL AND amount_d > 0
    QUALIFY row_number() OVER (PARTITION BY month, source_system, invoice_id ORDER BY updated_ts DESC NULLS LAST, file_name DESC, visit_id DESC NULLS LAST, try_cast(invoice_amount AS DECIMAL(10, 2)) DESC NULLS LAST) = 1
),
sides AS (
    SELECT v.month, ('0x' || substr(sha256(v.source_system || '|' || v.hospital_id), 1, 15))::BIGINT AS hospital_key, b.amount, true AS closed
    FROM closed_bills b JOIN closed_visits v USING (month, source_system, visit_id)
    WHERE date_trunc('month', v.visit_d) = v.month
    UNION ALL
    SELECT date_trunc('month', v.visit_date)::DATE, v.hospital_key, i.invoice_amount, false
    FROM invoice_fact i JOIN visit_fact v ON v.visit_key = i.visit_key
)
SELECT month, hospital_key,
    coalesce(sum(amount) FILTER (closed), 0)::DECIMAL(18, 2) AS closed_revenue,
    coalesce(sum(amount) FILTER (NOT closed), 0)::DECIMAL(18, 2) AS current_revenue,
    (coalesce(sum(amount) FILTER (NOT closed), 0) - coalesce(sum(amount) FILTER (closed), 0))::DECIMAL(18, 2) AS restated,
    count(*) FILTER (closed) AS closed_invoices,
    count(*) FILTER (NOT closed) AS current_invoices
FROM sides GROUP BY ALL
