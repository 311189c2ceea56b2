WITH refreshed AS (
    SELECT left_id, right_id, similarity FROM matches WHERE right_id NOT IN (SELECT id FROM updates)
    UNION ALL
    SELECT left_id, id, similarity FROM update_matches JOIN latest_updates USING (update_id)
)
SELECT left_id, right_id, m.similarity AS old_similarity, r.similarity AS new_similarity,
    CASE WHEN m.similarity IS NULL THEN 'added' WHEN r.similarity IS NULL THEN 'removed' ELSE 'kept' END AS status
FROM matches m FULL JOIN refreshed r USING (left_id, right_id)
