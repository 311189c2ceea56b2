WITH folded AS (
    SELECT (row_no % 5 + 5) % 5 AS own_fold, bin, is_gold, count(*) AS n
    FROM labelled JOIN left_records ON id = left_id
    GROUP BY ALL
),
curves AS (
    SELECT fold, step,
        coalesce(sum(n) FILTER (own_fold = fold AND is_gold AND bin >= step), 0)::BIGINT AS tp,
        coalesce(sum(n) FILTER (own_fold = fold AND NOT is_gold AND bin >= step), 0)::BIGINT AS fp,
        coalesce(sum(n) FILTER (own_fold = fold AND is_gold AND bin < step), 0)::BIGINT AS fn,
        sum(n) FILTER (own_fold != fold AND is_gold AND bin >= step) AS other_hits,
        coalesce(sum(n) FILTER (own_fold != fold AND is_gold != (bin >= step)), 0) AS other_errors
    FROM (SELECT range::INT AS fold, step FROM range(5), steps) LEFT JOIN folded ON true
    GROUP BY fold, step
)
SELECT fold, step / 100 AS threshold, tp, fp, fn, if(tp > 0, 2 * tp / (2 * tp + fp + fn), 0) AS f_measure
FROM curves
QUALIFY row_number() OVER (
    PARTITION BY fold ORDER BY coalesce(2 * other_hits / (2 * other_hits + other_errors), 0) DESC, step DESC) = 1
