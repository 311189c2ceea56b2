WITH words AS (
    SELECT token, count(*) AS df, bool_or(side = 'left') AS is_known
    FROM counts
    WHERE regexp_full_match(token, '[a-z]{4,}')
    GROUP BY token
),
corrections AS (
    SELECT s.token, first(c.token ORDER BY c.df DESC, c.token) AS word
    FROM words s JOIN words c ON c.df > s.df AND abs(length(s.token) - length(c.token)) <= 1
    WHERE NOT s.is_known AND c.is_known AND damerau_levenshtein(s.token, c.token) = 1
    GROUP BY s.token
),
weighted AS (
    SELECT side, id, term, count(*) / count(*) OVER (PARTITION BY term) AS weight
    FROM (SELECT side, id, coalesce(word, token) AS term FROM occurrences LEFT JOIN corrections USING (token))
    GROUP BY side, id, term
),
scaled AS (SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY side, id)) AS unit FROM weighted),
cosines AS (
    SELECT l.id AS left_id, r.id AS right_id, sum(l.unit * r.unit) AS similarity
    FROM scaled l JOIN scaled r USING (term)
    WHERE l.side = 'left' AND r.side = 'right'
    GROUP BY ALL
)
SELECT left_id, right_id, similarity, g.left_id IS NOT NULL AS is_gold
FROM cosines LEFT JOIN gold g USING (left_id, right_id)
WHERE round(similarity, 9) >= 0.5
