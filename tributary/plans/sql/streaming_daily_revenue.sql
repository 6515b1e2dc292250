SELECT visit_date AS revenue_date, hospital_key, sum(invoice_amount)::DECIMAL(18, 2) AS total_revenue,
    (sum(invoice_amount) - sum(discount_amount))::DECIMAL(18, 2) AS net_revenue, count(*)::BIGINT AS invoice_count
FROM counted GROUP BY visit_date, hospital_key
