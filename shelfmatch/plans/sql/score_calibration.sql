-- The best rising fit at a bin is the greatest, over starts up to it, of the least mean over ends from it on.
WITH bins AS (
    SELECT bin, count(*) AS n_pairs, count(*) FILTER (is_gold) AS n_gold FROM labelled WHERE bin >= 10 GROUP BY bin
),
spans AS (
    SELECT low.bin AS low, high.bin AS high, sum(b.n_gold) / sum(b.n_pairs) AS mean
    FROM bins low, bins high, bins b
    WHERE b.bin BETWEEN low.bin AND high.bin
    GROUP BY ALL
)
SELECT bin, n_pairs, n_gold, max(least_mean) AS probability
FROM (
    SELECT bin, n_pairs, n_gold, low, min(mean) AS least_mean
    FROM bins JOIN spans ON bin BETWEEN low AND high
    GROUP BY ALL
)
GROUP BY ALL
