-- uses: owner_identity_clusters
WITH c AS (SELECT owner_key, cluster_id, source_system FROM job_owner_identity_clusters),
owners AS (SELECT cluster_id, count(*) AS owners, count(DISTINCT source_system) AS sources FROM c GROUP BY cluster_id),
pets AS (SELECT p.pet_key, c.cluster_id FROM pet_master p JOIN c ON c.owner_key = p.owner_key),
pet_counts AS (SELECT cluster_id, count(*) AS pets FROM pets GROUP BY cluster_id),
visits AS (
    SELECT pets.cluster_id, count(*) AS visits, sum(pv.n_invoices) AS invoice_count,
        sum(pv.revenue)::DECIMAL(18, 2) AS total_revenue,
        (sum(pv.revenue) - sum(pv.discount))::DECIMAL(18, 2) AS net_revenue,
        min(pv.visit_date) AS first_visit_date, max(pv.visit_date) AS last_visit_date
    FROM per_visit pv JOIN pets ON pets.pet_key = pv.pet_key GROUP BY pets.cluster_id
)
SELECT o.cluster_id, o.owners::BIGINT AS owners, o.sources::BIGINT AS sources,
    coalesce(pc.pets, 0)::BIGINT AS pets, coalesce(v.visits, 0)::BIGINT AS visits,
    coalesce(v.invoice_count, 0)::BIGINT AS invoice_count,
    coalesce(v.total_revenue, 0)::DECIMAL(18, 2) AS total_revenue,
    coalesce(v.net_revenue, 0)::DECIMAL(18, 2) AS net_revenue,
    v.first_visit_date, v.last_visit_date
FROM owners o LEFT JOIN pet_counts pc ON pc.cluster_id = o.cluster_id LEFT JOIN visits v ON v.cluster_id = o.cluster_id
