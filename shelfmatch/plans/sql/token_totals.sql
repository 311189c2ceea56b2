SELECT scope AS side, count(id) AS n_records, count(*) FILTER (len(tokens) = 0) AS n_tokenless,
    coalesce(sum(len(tokens)), 0)::BIGINT AS n_tokens,
    coalesce(sum(list_unique(tokens)), 0)::BIGINT AS n_postings,
    (SELECT count(DISTINCT token) FROM counts c WHERE scope IN (c.side, 'both')) AS n_distinct
FROM (VALUES ('left'), ('right'), ('both')) scopes(scope)
LEFT JOIN corpus ON scope IN (corpus.side, 'both')
GROUP BY scope
