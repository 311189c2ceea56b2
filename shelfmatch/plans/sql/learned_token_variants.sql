WITH titles AS (
    SELECT DISTINCT *
    FROM (SELECT side, id, unnest(regexp_extract_all(lower(title), '[a-z0-9_]+')) AS token FROM records)
    WHERE token NOT IN (SELECT word FROM stop_words)
),
on_left AS (SELECT left_id, right_id, token FROM known_gold JOIN titles ON side = 'left' AND id = left_id),
on_right AS (SELECT left_id, right_id, token FROM known_gold JOIN titles ON side = 'right' AND id = right_id),
lost AS (SELECT *, count(*) OVER (PARTITION BY token) AS n_lost FROM (FROM on_left EXCEPT FROM on_right)),
gained AS (SELECT *, count(*) OVER (PARTITION BY token) AS n_gained FROM (FROM on_right EXCEPT FROM on_left))
SELECT lost.token AS left_token, gained.token AS right_token, count(*) AS n_together, n_lost, n_gained,
    2 * count(*) / (n_lost + n_gained) AS strength
FROM lost JOIN gained USING (left_id, right_id)
GROUP BY lost.token, gained.token, n_lost, n_gained
HAVING n_together >= 2 AND strength >= 0.5
