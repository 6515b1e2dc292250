-- uses: quarantine
WITH rejected AS (
    SELECT source_system, rejected_from_table, bad_record_id, count(*) AS rejected_rows,
        max(try_strptime(raw_data->>'updated_timestamp', '%Y-%m-%d %H:%M:%S')) AS last_rejected_update
    FROM job_quarantine GROUP BY ALL
),
good AS (
    SELECT source_system, 'pet_master' AS tab, pet_id AS id, updated_ts FROM typed WHERE pet_name IS NOT NULL
    UNION ALL
    SELECT source_system, 'owner_master', owner_id, updated_ts FROM typed WHERE owner_email IS NULL OR contains(owner_email, '@')
    UNION ALL
    SELECT source_system, 'visit_fact', visit_id, updated_ts FROM typed WHERE visit_d IS NOT NULL AND doctor_id IS NOT NULL AND hospital_id IS NOT NULL
    UNION ALL
    SELECT source_system, 'treatment_fact', treatment_id, updated_ts FROM typed WHERE medication_name IS NOT NULL
    UNION ALL
    SELECT source_system, 'invoice_fact', invoice_id, updated_ts FROM typed WHERE amount_d > 0
),
latest AS (
    SELECT source_system, tab, id, max(updated_ts) AS last_good FROM good WHERE id IS NOT NULL GROUP BY ALL
)
SELECT r.source_system, r.rejected_from_table, r.bad_record_id, r.rejected_rows, r.last_rejected_update,
    CASE WHEN l.id IS NULL THEN 'missing'
         WHEN r.last_rejected_update IS NOT NULL AND (l.last_good IS NULL OR r.last_rejected_update > l.last_good) THEN 'stale'
         ELSE 'repaired' END AS state
FROM rejected r
LEFT JOIN latest l ON l.source_system = r.source_system AND l.tab = r.rejected_from_table AND l.id = r.bad_record_id
