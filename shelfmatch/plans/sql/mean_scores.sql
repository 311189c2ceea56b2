SELECT count(g.left_id) AS n_gold, count(*) - count(g.left_id) AS n_other,
    avg(coalesce(similarity, 0)) FILTER (g.left_id IS NOT NULL) AS mean_gold,
    avg(coalesce(similarity, 0)) FILTER (g.left_id IS NULL) AS mean_other
FROM records l
JOIN records r ON l.side = 'left' AND r.side = 'right'
LEFT JOIN scores s ON s.left_id = l.id AND s.right_id = r.id
LEFT JOIN gold g ON g.left_id = l.id AND g.right_id = r.id
