WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY right_id ORDER BY rounded DESC, left_id) AS rank
    FROM scores
    WHERE rounded >= 0.3
)
SELECT r.id AS right_id, count(rank) AS n_candidates, max(c.left_id) FILTER (rank = 1) AS left_id,
    max(c.similarity) FILTER (rank = 1) AS similarity, max(c.similarity) FILTER (rank = 2) AS second_similarity
FROM right_records r LEFT JOIN ranked c ON c.right_id = r.id
GROUP BY r.id
