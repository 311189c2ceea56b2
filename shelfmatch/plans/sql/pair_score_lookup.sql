SELECT request_id, left_id, right_id, coalesce(similarity, 0) AS similarity
FROM (SELECT DISTINCT * FROM pair_requests) LEFT JOIN scores USING (left_id, right_id)
WHERE left_id IN (SELECT id FROM left_records) AND right_id IN (SELECT id FROM right_records)
