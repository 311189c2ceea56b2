WITH texts AS (
    SELECT 'left' AS side, id,
        regexp_extract_all(lower(concat_ws(' ', title, description, manufacturer)), '[a-z0-9_]+') AS words
    FROM watch_products
    WHERE id IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY id)
    UNION ALL
    SELECT side, id, words FROM right_records
),
weighted AS (
    SELECT side, id, token, count(*) / count(*) OVER (PARTITION BY token) AS weight
    FROM (SELECT side, id, unnest(words) AS token FROM texts)
    WHERE token NOT IN (SELECT word FROM stop_words)
    GROUP BY side, id, token
),
scaled AS (SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY side, id)) AS unit FROM weighted),
cosines AS (
    SELECT l.id AS left_id, r.id AS right_id, sum(l.unit * r.unit) AS cosine
    FROM scaled l JOIN scaled r USING (token)
    WHERE l.side = 'left' AND r.side = 'right'
    GROUP BY ALL
)
SELECT l.id AS left_id, r.id AS right_id, coalesce(cosine, 0) AS similarity
FROM texts l
JOIN texts r ON l.side = 'left' AND r.side = 'right'
LEFT JOIN cosines c ON c.left_id = l.id AND c.right_id = r.id
