SELECT left_id, right_id, coalesce(s.similarity, 0) AS similarity, s.similarity IS NULL AS missed
FROM gold LEFT JOIN scores s USING (left_id, right_id)
