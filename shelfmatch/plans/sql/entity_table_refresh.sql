WITH RECURSIVE refreshed AS MATERIALIZED (
    SELECT 'left:' || left_id AS a, 'right:' || right_id AS b FROM matches WHERE right_id NOT IN (SELECT id FROM updates)
    UNION ALL
    SELECT 'left:' || left_id, 'right:' || id FROM update_matches JOIN latest_updates USING (update_id)
),
new_records AS (
    SELECT side, id FROM records WHERE side = 'left' OR id NOT IN (SELECT id FROM updates)
    UNION ALL
    SELECT 'right', id FROM latest_updates WHERE NOT is_deleted
),
connected(side, id, label) AS (
    SELECT side, id, side || ':' || id FROM new_records
    UNION
    SELECT side, id, b FROM connected JOIN (FROM refreshed UNION ALL SELECT b, a FROM refreshed) ON a = label
),
compared AS (
    SELECT side, id, cluster_id AS old_cluster_id, new_cluster_id,
        cluster_id IS NOT NULL AND new_cluster_id IS NOT NULL AS survives
    FROM clusters FULL JOIN (SELECT side, id, min(label) AS new_cluster_id FROM connected GROUP BY ALL) USING (side, id)
)
SELECT side, id, old_cluster_id, new_cluster_id,
    survives AND count(DISTINCT new_cluster_id) OVER (PARTITION BY old_cluster_id) > 1 AS is_split,
    survives AND count(DISTINCT old_cluster_id) OVER (PARTITION BY new_cluster_id) > 1 AS is_merged
FROM compared
