WITH confusion AS (
    SELECT count(*) FILTER (is_gold AND bin >= 90) AS tp, count(*) FILTER (NOT is_gold AND bin >= 90) AS fp,
        count(*) FILTER (is_gold AND bin < 90) AS fn
    FROM labelled
)
SELECT 0.9::DOUBLE AS threshold, tp, fp, fn,
    (SELECT count(*) FROM left_records) * (SELECT count(*) FROM right_records)
        - (SELECT count(*) FROM known_gold) - fp AS tn,
    tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
    2 * "precision" * recall / nullif("precision" + recall, 0) AS f_measure
FROM confusion
