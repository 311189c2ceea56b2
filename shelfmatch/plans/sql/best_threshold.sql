WITH curve AS (
    SELECT step, count(*) FILTER (is_gold AND bin >= step) AS tp, count(*) FILTER (NOT is_gold AND bin >= step) AS fp,
        count(*) FILTER (is_gold AND bin < step) AS fn, count(*) FILTER (is_gold AND bin = step) AS gained
    FROM steps, labelled
    GROUP BY step
)
SELECT step / 100 AS threshold, tp, fp, fn, 2 * tp / (2 * tp + fp + fn) AS f_measure,
    sum(tp / (tp + fp) * gained / (tp + fn)) OVER () AS average_precision
FROM curve
WHERE tp > 0
ORDER BY f_measure DESC, step DESC
LIMIT 1
