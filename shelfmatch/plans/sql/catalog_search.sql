WITH weighted AS (
    SELECT pair_id, token, sum(idf) AS weight
    FROM (SELECT pair_id, unnest(regexp_extract_all(lower(left_text), '[a-z0-9_]+')) AS token FROM text_pairs)
    JOIN dictionary USING (token)
    GROUP BY ALL
),
searches AS (SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY pair_id)) AS unit FROM weighted),
hits AS (
    SELECT pair_id, r.id AS right_id, sum(s.unit * r.unit) AS similarity
    FROM searches s JOIN units r USING (token)
    WHERE r.side = 'right'
    GROUP BY ALL
)
SELECT pair_id, (row_number() OVER (PARTITION BY pair_id ORDER BY round(similarity, 9) DESC, right_id))::INT AS rank,
    right_id, similarity
FROM hits
WHERE round(similarity, 9) >= 0.1
QUALIFY rank <= 10
