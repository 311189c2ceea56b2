WITH choices AS (SELECT unnest(['title', 'description', 'title_manufacturer', 'all']) AS fields),
words AS (
    SELECT fields, side, id, unnest(regexp_extract_all(lower(CASE fields
        WHEN 'title' THEN title
        WHEN 'description' THEN description
        WHEN 'title_manufacturer' THEN concat_ws(' ', title, manufacturer)
        ELSE concat_ws(' ', title, description, manufacturer) END), '[a-z0-9_]+')) AS token
    FROM choices, records
),
weighted AS (
    SELECT fields, side, id, token, count(*) / count(*) OVER (PARTITION BY fields, token) AS weight
    FROM words
    WHERE token NOT IN (SELECT word FROM stop_words)
    GROUP BY fields, side, id, token
),
scaled AS (SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY fields, side, id)) AS unit FROM weighted),
predicted AS (
    SELECT fields, l.id AS left_id, r.id AS right_id
    FROM scaled l JOIN scaled r USING (fields, token)
    WHERE l.side = 'left' AND r.side = 'right'
    GROUP BY fields, l.id, r.id
    HAVING round(sum(l.unit * r.unit), 9) >= 0.5
),
confusion AS (
    SELECT fields, count(g.left_id) AS tp, count(p.left_id) - tp AS fp, (SELECT count(*) FROM gold) - tp AS fn
    FROM choices LEFT JOIN predicted p USING (fields) LEFT JOIN gold g USING (left_id, right_id)
    GROUP BY fields
)
SELECT *, 2 * nullif(tp, 0) / (2 * tp + fp + fn) AS f_measure FROM confusion
