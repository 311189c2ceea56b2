WITH depths AS (SELECT unnest([1, 3, 5, 10]) AS k),
ranked AS (SELECT *, row_number() OVER (PARTITION BY left_id ORDER BY rounded DESC, right_id) AS rank FROM scores),
gold_ranks AS (
    SELECT left_id, rank, rank = min(rank) OVER (PARTITION BY left_id) AS is_best
    FROM known_gold LEFT JOIN ranked USING (left_id, right_id)
)
SELECT k, count(left_id) AS n_gold, count(*) FILTER (rank <= k) AS n_found, n_found / nullif(n_gold, 0) AS recall,
    coalesce(sum(1 / rank) FILTER (is_best AND rank <= k), 0) / nullif(count(DISTINCT left_id), 0) AS mrr
FROM depths LEFT JOIN gold_ranks ON true
GROUP BY k
