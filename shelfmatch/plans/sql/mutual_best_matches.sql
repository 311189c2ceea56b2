SELECT left_id, right_id, similarity
FROM scores
QUALIFY row_number() OVER (PARTITION BY left_id ORDER BY rounded DESC, right_id) = 1
    AND row_number() OVER (PARTITION BY right_id ORDER BY rounded DESC, left_id) = 1
