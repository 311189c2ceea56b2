SELECT left_id, right_id, dot / nullif(l.norm * r.norm, 0) AS similarity
FROM supplied_dots
JOIN supplied_norms l ON l.side = 'left' AND l.id = left_id
JOIN supplied_norms r ON r.side = 'right' AND r.id = right_id
WHERE round(similarity, 9) >= 0.5
