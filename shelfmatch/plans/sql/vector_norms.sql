SELECT side, id, count(token) AS n_terms, sqrt(coalesce(sum(weight * weight), 0)) AS norm
FROM records LEFT JOIN weights USING (side, id)
GROUP BY ALL
