WITH words AS (
    SELECT token, count(*) AS df, bool_or(side = 'left') AS is_known
    FROM counts
    WHERE regexp_full_match(token, '[a-z]{4,}')
    GROUP BY token
)
SELECT s.token, s.df, count(*) AS n_candidates, first(c.token ORDER BY c.df DESC, c.token) AS correction,
    max(c.df) AS correction_df
FROM words s JOIN words c ON c.df > s.df AND abs(length(s.token) - length(c.token)) <= 1
WHERE NOT s.is_known AND c.is_known AND damerau_levenshtein(s.token, c.token) = 1
GROUP BY s.token, s.df
