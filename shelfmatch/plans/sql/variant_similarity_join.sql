WITH titles AS (
    SELECT DISTINCT *
    FROM (SELECT side, id, unnest(regexp_extract_all(lower(title), '[a-z0-9_]+')) AS token FROM records)
    WHERE token NOT IN (SELECT word FROM stop_words)
),
products AS (SELECT id AS left_id, row_no % 5 = 0 AS held_out FROM left_records),
examples AS (SELECT left_id, right_id FROM known_gold JOIN products USING (left_id) WHERE NOT held_out),
on_left AS (SELECT left_id, right_id, token FROM examples JOIN titles ON side = 'left' AND id = left_id),
on_right AS (SELECT left_id, right_id, token FROM examples JOIN titles ON side = 'right' AND id = right_id),
lost AS (SELECT *, count(*) OVER (PARTITION BY token) AS n_lost FROM (FROM on_left EXCEPT FROM on_right)),
gained AS (SELECT *, count(*) OVER (PARTITION BY token) AS n_gained FROM (FROM on_right EXCEPT FROM on_left)),
variants AS (
    SELECT lost.token AS word, gained.token AS token, 2 * count(*) / (n_lost + n_gained) AS strength
    FROM lost JOIN gained USING (left_id, right_id)
    GROUP BY lost.token, gained.token, n_lost, n_gained
    HAVING count(*) >= 2 AND strength >= 0.5
),
abbreviations AS (
    SELECT token, first(word ORDER BY strength DESC, word) AS word
    FROM variants
    WHERE regexp_matches(word, array_to_string(string_split(token, ''), '.*'))
    GROUP BY token
),
weighted AS (
    SELECT side, id, term, count(*) / count(*) OVER (PARTITION BY term) AS weight
    FROM (SELECT side, id, coalesce(word, token) AS term FROM occurrences LEFT JOIN abbreviations USING (token))
    GROUP BY side, id, term
),
scaled AS (SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY side, id)) AS unit FROM weighted),
cosines AS (
    SELECT l.id AS left_id, r.id AS right_id, sum(l.unit * r.unit) AS similarity
    FROM scaled l JOIN scaled r USING (term)
    WHERE l.side = 'left' AND r.side = 'right'
    GROUP BY ALL
)
SELECT left_id, right_id, similarity, held_out, g.left_id IS NOT NULL AS is_gold
FROM cosines JOIN products USING (left_id) LEFT JOIN gold g USING (left_id, right_id)
WHERE round(similarity, 9) >= 0.5
