SELECT left_id, right_id, count(*) FILTER (df <= 20) AS n_rare, count(*) AS n_shared, sum(contribution) AS similarity
FROM shared_tokens
GROUP BY left_id, right_id
HAVING n_rare > 0
