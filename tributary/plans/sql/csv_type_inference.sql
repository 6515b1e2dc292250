WITH long AS (
    (UNPIVOT (SELECT 'hospital_a' AS src, * FROM hospital_a_export) ON COLUMNS(* EXCLUDE (src, landing_file)) INTO NAME column_name VALUE val)
    UNION ALL BY NAME
    (UNPIVOT (SELECT 'hospital_b' AS src, * FROM hospital_b_export) ON COLUMNS(* EXCLUDE (src, landing_file)) INTO NAME column_name VALUE val)
    UNION ALL BY NAME
    (UNPIVOT (SELECT 'hospital_c' AS src, * FROM hospital_c_export) ON COLUMNS(* EXCLUDE (src, landing_file)) INTO NAME column_name VALUE val)
    UNION ALL BY NAME
    (UNPIVOT (SELECT 'hospital_d' AS src, * FROM hospital_d_export) ON COLUMNS(* EXCLUDE (src, landing_file)) INTO NAME column_name VALUE val)
    UNION ALL BY NAME
    (UNPIVOT (SELECT 'hospital_e' AS src, * FROM hospital_e_export) ON COLUMNS(* EXCLUDE (src, landing_file)) INTO NAME column_name VALUE val)
),
cols AS (
    SELECT 'hospital_a' AS src, column_name FROM (DESCRIBE hospital_a_export)
    UNION ALL SELECT 'hospital_b', column_name FROM (DESCRIBE hospital_b_export)
    UNION ALL SELECT 'hospital_c', column_name FROM (DESCRIBE hospital_c_export)
    UNION ALL SELECT 'hospital_d', column_name FROM (DESCRIBE hospital_d_export)
    UNION ALL SELECT 'hospital_e', column_name FROM (DESCRIBE hospital_e_export)
),
agg AS (
    SELECT src, column_name, count(*) AS n,
        bool_and(regexp_matches(val, '^-?[0-9]+$') AND try_cast(val AS BIGINT) IS NOT NULL) AS b,
        bool_and(regexp_matches(val, '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')) AS d,
        bool_and(regexp_matches(val, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_cast(val AS DATE) IS NOT NULL) AS dt,
        bool_and(regexp_matches(val, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                 AND try_strptime(val, '%Y-%m-%d %H:%M:%S') IS NOT NULL) AS ts
    FROM long GROUP BY ALL
)
SELECT c.src AS source_system, c.column_name,
    CASE WHEN coalesce(a.n, 0) = 0 THEN 'string' WHEN a.b THEN 'bigint' WHEN a.d THEN 'double'
         WHEN a.dt THEN 'date' WHEN a.ts THEN 'timestamp' ELSE 'string' END AS inferred_type,
    coalesce(a.n, 0)::BIGINT AS non_null
FROM cols c LEFT JOIN agg a ON a.src = c.src AND a.column_name = c.column_name
WHERE c.column_name <> 'landing_file'
