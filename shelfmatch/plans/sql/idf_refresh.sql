WITH untouched AS (SELECT side, id FROM records WHERE side = 'left' OR id NOT IN (SELECT id FROM updates)),
held AS (
    SELECT token FROM counts SEMI JOIN untouched USING (side, id)
    UNION ALL
    SELECT token FROM update_counts SEMI JOIN latest_updates USING (update_id)
)
SELECT token, coalesce(df, 0) AS df_before, coalesce(n, 0) AS df_after,
    ((SELECT count(*) FROM untouched) + (SELECT count(*) FROM latest_updates WHERE NOT is_deleted)) / n AS idf_after
FROM dictionary FULL JOIN (SELECT token, count(*) AS n FROM held GROUP BY token) USING (token)
