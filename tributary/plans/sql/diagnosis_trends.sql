WITH v AS (
    SELECT source_system, diagnosis_code, diagnosis_description, pet_key,
        date_trunc('month', visit_date)::DATE AS visit_month
    FROM visit_fact
),
descr AS (SELECT source_system, diagnosis_code, min(diagnosis_description) AS d FROM v GROUP BY ALL),
months AS (SELECT source_system, visit_month, count(*) AS mv FROM v GROUP BY ALL)
SELECT v.source_system, v.diagnosis_code, v.visit_month, any_value(descr.d) AS diagnosis_description,
    count(*)::BIGINT AS visits, count(DISTINCT v.pet_key)::BIGINT AS pets,
    (count(*) / any_value(months.mv))::DOUBLE AS share
FROM v
JOIN descr ON descr.source_system = v.source_system AND descr.diagnosis_code IS NOT DISTINCT FROM v.diagnosis_code
JOIN months ON months.source_system = v.source_system AND months.visit_month = v.visit_month
GROUP BY v.source_system, v.diagnosis_code, v.visit_month
