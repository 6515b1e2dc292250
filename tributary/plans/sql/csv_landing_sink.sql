WITH long AS (
    (UNPIVOT hospital_a_export ON COLUMNS(* EXCLUDE (landing_file)) INTO NAME column_name VALUE val)
    UNION ALL BY NAME (UNPIVOT hospital_b_export ON COLUMNS(* EXCLUDE (landing_file)) INTO NAME column_name VALUE val)
    UNION ALL BY NAME (UNPIVOT hospital_c_export ON COLUMNS(* EXCLUDE (landing_file)) INTO NAME column_name VALUE val)
    UNION ALL BY NAME (UNPIVOT hospital_d_export ON COLUMNS(* EXCLUDE (landing_file)) INTO NAME column_name VALUE val)
    UNION ALL BY NAME (UNPIVOT hospital_e_export ON COLUMNS(* EXCLUDE (landing_file)) INTO NAME column_name VALUE val)
),
files AS (
    SELECT landing_file, count(*) AS rows FROM (
        SELECT landing_file FROM hospital_a_export UNION ALL SELECT landing_file FROM hospital_b_export
        UNION ALL SELECT landing_file FROM hospital_c_export UNION ALL SELECT landing_file FROM hospital_d_export
        UNION ALL SELECT landing_file FROM hospital_e_export) GROUP BY landing_file
)
SELECT f.landing_file, f.rows::BIGINT AS rows, c.columns::INT AS columns
FROM files f JOIN (SELECT landing_file, count(DISTINCT column_name) AS columns FROM long GROUP BY landing_file) c
    ON c.landing_file = f.landing_file
