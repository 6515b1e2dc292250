-- partial: start_time, end_time and duration_seconds are clock values
SELECT 'silver_refresh' AS job_name, 'visit_fact' AS pipeline_name, 'SUCCEEDED' AS status,
    count(*)::BIGINT AS rows_read,
    (count(*) - count(*) FILTER (WHERE visit_id IS NULL)
        - count(*) FILTER (WHERE visit_id IS NOT NULL AND (visit_d IS NULL OR doctor_id IS NULL OR hospital_id IS NULL)))::BIGINT AS rows_processed,
    (count(*) FILTER (WHERE visit_id IS NULL))::BIGINT AS rows_failed,
    (count(*) FILTER (WHERE visit_id IS NOT NULL AND (visit_d IS NULL OR doctor_id IS NULL OR hospital_id IS NULL)))::BIGINT AS rows_quarantined,
    source_system, CAST(NULL AS VARCHAR) AS error_message
FROM typed GROUP BY source_system
