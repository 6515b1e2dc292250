-- Every visit with its counted invoices rolled up (zeros when none).
SELECT v.visit_key, v.visit_date, v.hospital_key, v.doctor_key, v.pet_key,
    count(i.invoice_key) AS n_invoices,
    count(i.invoice_key) FILTER (WHERE lower(trim(i.payment_status)) = 'paid') AS n_paid,
    coalesce(sum(i.invoice_amount), 0) AS revenue,
    coalesce(sum(i.tax_amount), 0) AS tax,
    coalesce(sum(i.discount_amount), 0) AS discount
FROM visit_fact v LEFT JOIN invoice_fact i ON i.visit_key = v.visit_key
GROUP BY ALL
