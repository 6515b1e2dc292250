WITH v AS (
    SELECT doctor_key, visit_date, pet_key, date_trunc('week', visit_date)::DATE AS week_start FROM visit_fact
),
days AS (
    SELECT doctor_key, week_start, visit_date, count(*) AS n,
        row_number() OVER (PARTITION BY doctor_key, week_start ORDER BY count(*) DESC, visit_date) AS rn
    FROM v GROUP BY doctor_key, week_start, visit_date
)
SELECT v.doctor_key, v.week_start, any_value(d.doctor_name) AS doctor_name, count(*)::BIGINT AS visits,
    count(DISTINCT v.pet_key)::BIGINT AS pets, any_value(b.visit_date) AS busiest_day,
    any_value(b.n)::BIGINT AS busiest_day_visits
FROM v
JOIN days b ON b.doctor_key = v.doctor_key AND b.week_start = v.week_start AND b.rn = 1
LEFT JOIN doctor_master d ON d.doctor_key = v.doctor_key
GROUP BY v.doctor_key, v.week_start
