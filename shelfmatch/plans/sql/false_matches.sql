SELECT left_id, right_id, similarity,
    left_id IN (SELECT left_id FROM gold) AS left_in_gold,
    right_id IN (SELECT right_id FROM gold) AS right_in_gold
FROM matches ANTI JOIN gold USING (left_id, right_id)
