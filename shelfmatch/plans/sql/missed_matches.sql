WITH missed AS (FROM gold ANTI JOIN matches USING (left_id, right_id)),
held AS (
    SELECT left_id, right_id, token, unit FROM known_gold JOIN units ON side = 'left' AND id = left_id
    UNION ALL
    SELECT left_id, right_id, token, unit FROM known_gold JOIN units ON side = 'right' AND id = right_id
),
obstacles AS (
    SELECT left_id, right_id, first(token ORDER BY round(unit, 9) DESC, token) AS obstacle
    FROM (FROM held QUALIFY count(*) OVER (PARTITION BY left_id, right_id, token) = 1)
    GROUP BY ALL
)
SELECT left_id, right_id, coalesce(s.similarity, 0) AS similarity,
    CASE
        WHEN l.id IS NULL OR r.id IS NULL THEN 'unknown_id'
        WHEN len(l.tokens) = 0 OR len(r.tokens) = 0 THEN 'no_tokens'
        WHEN s.similarity IS NULL THEN 'no_shared_token'
        ELSE 'low_score'
    END AS reason,
    obstacle
FROM missed
LEFT JOIN scores s USING (left_id, right_id)
LEFT JOIN obstacles USING (left_id, right_id)
LEFT JOIN corpus l ON l.side = 'left' AND l.id = left_id
LEFT JOIN corpus r ON r.side = 'right' AND r.id = right_id
