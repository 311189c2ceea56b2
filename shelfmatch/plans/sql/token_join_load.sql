WITH holders AS (
    SELECT token, count(*) FILTER (side = 'left') AS df_left, count(*) FILTER (side = 'right') AS df_right,
        df_left * df_right AS n_pairs
    FROM counts
    GROUP BY token
)
SELECT (row_number() OVER heaviest)::INT AS rank, token, df_left, df_right, n_pairs,
    n_pairs / sum(n_pairs) OVER () AS share, sum(n_pairs) OVER heaviest / sum(n_pairs) OVER () AS cumulative_share
FROM holders
WHERE n_pairs > 0
WINDOW heaviest AS (ORDER BY n_pairs DESC, token)
QUALIFY rank <= 100
