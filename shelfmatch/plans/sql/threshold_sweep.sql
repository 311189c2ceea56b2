SELECT step, step / 100 AS threshold, count(*) FILTER (is_gold) AS tp, count(*) FILTER (NOT is_gold) AS fp,
    any_value(n_gold) - tp AS fn, tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
    2 * "precision" * recall / nullif("precision" + recall, 0) AS f_measure
FROM (SELECT step, (SELECT count(*) FROM gold) AS n_gold FROM steps) LEFT JOIN labelled ON bin >= step
GROUP BY step
