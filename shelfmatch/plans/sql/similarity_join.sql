SELECT left_id, right_id, similarity FROM matches
