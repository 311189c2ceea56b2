SELECT side, row_no, id, concat(title, ' ', description, ' ', manufacturer) AS text,
    regexp_extract_all(lower(text), '[a-z0-9_]+') AS tokens
FROM loaded
