SELECT left_id, right_id, similarity FROM matches SEMI JOIN gold USING (left_id, right_id)
