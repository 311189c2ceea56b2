-- Percent 0 stands for the true clusters.
WITH RECURSIVE percents AS (SELECT unnest([0, 30, 50, 70, 90]) AS "percent"),
edges AS (
    SELECT "percent", 'left:' || left_id AS a, 'right:' || right_id AS b
    FROM percents JOIN scores ON "percent" > 0 AND bin >= "percent"
    UNION ALL
    SELECT 0, 'left:' || left_id, 'right:' || right_id FROM known_gold
),
both_ways AS (SELECT * FROM edges UNION ALL SELECT "percent", b, a FROM edges),
connected("percent", node, other) AS (
    SELECT "percent", side || ':' || id, side || ':' || id FROM percents, records
    UNION
    SELECT c."percent", node, b FROM connected c JOIN both_ways e ON e."percent" = c."percent" AND a = other
),
grouped AS (SELECT "percent", node, min(other) AS cluster, count(*) AS size FROM connected GROUP BY ALL),
compared AS (
    SELECT p."percent", p.cluster, p.size, t.size AS true_size,
        count(*) OVER (PARTITION BY p."percent", p.cluster, t.cluster) AS overlap
    FROM grouped p JOIN grouped t USING (node)
    WHERE p."percent" > 0 AND t."percent" = 0
)
SELECT "percent", count(DISTINCT cluster) AS n_clusters, max(size) AS max_size,
    avg(overlap / size) AS "precision", avg(overlap / true_size) AS recall
FROM compared
GROUP BY "percent"
