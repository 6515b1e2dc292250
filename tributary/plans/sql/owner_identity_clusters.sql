WITH RECURSIVE tokens AS (
    SELECT DISTINCT owner_key, t AS token FROM (
        SELECT owner_key, CASE WHEN contains(lower(trim(email)), '@') THEN 'e:' || lower(trim(email)) END AS t FROM owner_master
        UNION ALL
        SELECT owner_key, CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 7
                               THEN 'p:' || regexp_replace(phone, '[^0-9]', '', 'g') END FROM owner_master
    ) WHERE t IS NOT NULL
),
links AS (
    SELECT DISTINCT a.owner_key AS a, b.owner_key AS b FROM tokens a JOIN tokens b ON a.token = b.token
),
reach(a, b) AS (
    SELECT owner_key, owner_key FROM owner_master
    UNION
    SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b
),
comp AS (SELECT a AS owner_key, min(b) AS cluster_id FROM reach GROUP BY a)
SELECT o.owner_key, o.source_system, o.owner_id, c.cluster_id,
    (count(*) OVER (PARTITION BY c.cluster_id))::BIGINT AS cluster_size
FROM owner_master o JOIN comp c ON c.owner_key = o.owner_key
