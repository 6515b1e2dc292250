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
per_file AS (SELECT DISTINCT src, column_name, landing_file FROM long)
SELECT p.src AS source_system, p.column_name,
    min(try_cast(regexp_extract(landing_file, '/(\d{4}-\d{2}-\d{2})/[^/]+$', 1) AS DATE)) AS first_file_date,
    max(try_cast(regexp_extract(landing_file, '/(\d{4}-\d{2}-\d{2})/[^/]+$', 1) AS DATE)) AS last_file_date,
    count(*)::BIGINT AS files,
    any_value(d.canonical_column) IS NOT NULL AS mapped,
    coalesce(any_value(d.canonical_column), p.column_name) AS canonical_name
FROM per_file p
LEFT JOIN (SELECT DISTINCT source_name, source_column, canonical_column FROM dialect_columns) d
    ON d.source_name = p.src AND d.source_column = p.column_name
GROUP BY p.src, p.column_name
