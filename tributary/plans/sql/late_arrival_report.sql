WITH lines AS (
    SELECT 'hospital_a' AS source_system, landing_file, visit_date AS vd FROM hospital_a_export
    UNION ALL SELECT 'hospital_b', landing_file, appointment_date FROM hospital_b_export
    UNION ALL SELECT 'hospital_c', landing_file, visit_timestamp FROM hospital_c_export
    UNION ALL SELECT 'hospital_d', landing_file, encounter_date FROM hospital_d_export
    UNION ALL SELECT 'hospital_e', landing_file, case_date FROM hospital_e_export
),
lags AS (
    SELECT source_system,
        date_diff('day',
            CASE WHEN regexp_matches(vd, '^\d{4}-\d{2}-\d{2}([ T].*)?$') THEN try_cast(substr(vd, 1, 10) AS DATE) END,
            try_cast(regexp_extract(landing_file, '/(\d{4}-\d{2}-\d{2})/[^/]+$', 1) AS DATE)) AS lag
    FROM lines
)
SELECT source_system,
    CASE WHEN lag IS NULL THEN 'unparsed' WHEN lag <= 1 THEN '0-1' WHEN lag <= 7 THEN '2-7'
         WHEN lag <= 30 THEN '8-30' WHEN lag <= 90 THEN '31-90' ELSE '91+' END AS bucket,
    count(*)::BIGINT AS lines, max(lag)::INT AS max_lag
FROM lags GROUP BY ALL
