SELECT left_id, right_id,
    (row_number() OVER (PARTITION BY left_id, right_id ORDER BY round(contribution, 9) DESC, token))::INT AS rank,
    token, contribution, similarity
FROM matches JOIN shared_tokens USING (left_id, right_id)
QUALIFY rank <= 3
