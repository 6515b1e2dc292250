-- partial: approx_pets is an estimate; this states the exact distinct count it estimates
SELECT hospital_key, date_trunc('month', visit_date)::DATE AS visit_month, count(*)::BIGINT AS visits,
    count(DISTINCT pet_key)::BIGINT AS exact_pets
FROM visit_fact GROUP BY ALL
