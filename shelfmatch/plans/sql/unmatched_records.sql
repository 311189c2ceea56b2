WITH best AS (
    SELECT 'left' AS side, left_id AS id, max(rounded) AS score FROM scores GROUP BY left_id
    UNION ALL
    SELECT 'right', right_id, max(rounded) FROM scores GROUP BY right_id
)
SELECT side, id,
    CASE WHEN len(tokens) = 0 THEN 'no_tokens' WHEN score IS NULL THEN 'no_shared_token' ELSE 'low_score' END AS reason
FROM corpus LEFT JOIN best USING (side, id)
WHERE coalesce(score, 0) < 0.5
