WITH weighted AS (
    SELECT side, id, token, count(*) / count(*) OVER (PARTITION BY token) AS weight
    FROM (
        SELECT side, id, unnest(regexp_extract_all(
            translate(strip_accents(lower(concat_ws(' ', title, description, manufacturer))), 'øđł', 'odl'),
            '[a-z0-9_]+')) AS token
        FROM records
    )
    WHERE token NOT IN (SELECT word FROM stop_words)
    GROUP BY side, id, token
),
scaled AS (SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY side, id)) AS unit FROM weighted)
SELECT l.id AS left_id, r.id AS right_id, sum(l.unit * r.unit) AS similarity
FROM scaled l JOIN scaled r USING (token)
WHERE l.side = 'left' AND r.side = 'right'
GROUP BY l.id, r.id
HAVING round(similarity, 9) >= 0.5
