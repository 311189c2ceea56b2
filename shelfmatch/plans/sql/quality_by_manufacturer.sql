SELECT lower(trim(coalesce(r.manufacturer, ''), ' ')) AS manufacturer, count(DISTINCT r.id) AS n_listings,
    count(*) FILTER (is_gold AND bin >= 50) AS tp, count(*) FILTER (NOT is_gold AND bin >= 50) AS fp,
    count(*) FILTER (is_gold AND bin < 50) AS fn,
    tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall
FROM right_records r LEFT JOIN labelled ON right_id = r.id
GROUP BY 1
