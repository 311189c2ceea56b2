SELECT left_id, right_id, coalesce(d.dot, 0) AS dot, l.norm AS left_norm, r.norm AS right_norm,
    coalesce(d.dot / nullif(l.norm * r.norm, 0), 0) AS cosine
FROM (SELECT DISTINCT left_id, right_id FROM pair_requests)
LEFT JOIN supplied_dots d USING (left_id, right_id)
JOIN supplied_norms l ON l.side = 'left' AND l.id = left_id
JOIN supplied_norms r ON r.side = 'right' AND r.id = right_id
