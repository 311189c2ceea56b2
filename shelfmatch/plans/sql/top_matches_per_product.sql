SELECT left_id, (row_number() OVER (PARTITION BY left_id ORDER BY rounded DESC, right_id))::INT AS rank,
    right_id, similarity
FROM scores
QUALIFY rank <= 5
