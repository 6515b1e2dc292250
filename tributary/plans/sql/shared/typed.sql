-- Canonical rows with parsed dates, timestamps and money.
SELECT *,
    try_strptime(created_timestamp, '%Y-%m-%d %H:%M:%S') AS created_ts,
    try_strptime(updated_timestamp, '%Y-%m-%d %H:%M:%S') AS updated_ts,
    CASE WHEN regexp_matches(visit_date, '^\d{4}-\d{2}-\d{2}([ T].*)?$')
         THEN try_cast(substr(visit_date, 1, 10) AS DATE) END AS visit_d,
    CASE WHEN regexp_matches(birth_date, '^\d{4}-\d{2}-\d{2}([ T].*)?$')
         THEN try_cast(substr(birth_date, 1, 10) AS DATE) END AS birth_d,
    try_cast(invoice_amount AS DECIMAL(18, 2)) AS amount_d
FROM canonical
