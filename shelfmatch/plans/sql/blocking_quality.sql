WITH pairs AS (
    SELECT min(df) AS rarest, count(g.left_id) > 0 AS is_gold
    FROM shared_tokens s LEFT JOIN gold g USING (left_id, right_id)
    GROUP BY s.left_id, s.right_id
)
SELECT max_df, count(rarest) AS n_candidates, count(*) FILTER (is_gold) AS n_gold_kept,
    n_gold_kept / nullif((SELECT count(*) FROM known_gold), 0) AS recall,
    1 - n_candidates / nullif((SELECT count(*) FROM left_records) * (SELECT count(*) FROM right_records), 0)
        AS reduction
FROM (SELECT unnest([2, 5, 10, 20, 50, 100, 200]) AS max_df) LEFT JOIN pairs ON rarest <= max_df
GROUP BY max_df
