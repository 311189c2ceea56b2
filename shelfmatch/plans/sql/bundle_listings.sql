WITH partners AS (
    SELECT *, first(left_id) OVER (PARTITION BY right_id ORDER BY rounded DESC, left_id) AS first_left_id,
        first(similarity) OVER (PARTITION BY right_id ORDER BY rounded DESC, left_id) AS first_similarity
    FROM scores
    WHERE rounded >= 0.25
),
parts AS (
    SELECT p.right_id, p.first_left_id, p.left_id AS second_left_id,
        any_value(p.first_similarity) - coalesce(sum(f.contribution), 0) AS first_part,
        coalesce(sum(s.contribution) FILTER (f.token IS NULL), 0) AS second_part
    FROM partners p
    JOIN shared_tokens s USING (left_id, right_id)
    LEFT JOIN shared_tokens f ON f.left_id = p.first_left_id AND f.right_id = p.right_id AND f.token = s.token
    GROUP BY p.right_id, p.first_left_id, p.left_id
)
FROM parts
WHERE round(first_part, 9) >= 0.25 AND round(second_part, 9) >= 0.25
QUALIFY row_number() OVER (PARTITION BY right_id ORDER BY round(second_part, 9) DESC, second_left_id) = 1
