-- Every landed line of hospital_b with its file's base name.
SELECT regexp_extract(landing_file, '([^/]+)$', 1) AS file_name, * EXCLUDE (landing_file)
FROM hospital_b_export
