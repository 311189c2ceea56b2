SELECT side, id, len(tokens) AS n_tokens, tokens
FROM corpus
QUALIFY row_number() OVER (PARTITION BY side ORDER BY len(tokens) DESC, row_no) = 1
