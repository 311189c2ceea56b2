WITH RECURSIVE with_left(left_id, right_id, label) AS (
    SELECT left_id, right_id, 'left:' || left_id FROM matches
    UNION
    SELECT left_id, right_id, b
    FROM with_left JOIN links ON a = label
    WHERE NOT (a = 'left:' || left_id AND b = 'right:' || right_id)
),
cuts AS (
    SELECT left_id, right_id, count(*) AS n_with_left
    FROM with_left
    GROUP BY left_id, right_id
    HAVING NOT bool_or(label = 'right:' || right_id)
)
SELECT left_id, right_id, similarity, n_with_left, cluster_size - n_with_left AS n_with_right
FROM cuts JOIN matches USING (left_id, right_id) JOIN clusters ON side = 'left' AND id = left_id
