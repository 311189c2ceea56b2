WITH RECURSIVE chains(left_id, frontier, seen, n_hops) AS (
    SELECT left_id, list(right_id), list(right_id), 1 FROM gold GROUP BY left_id
    UNION ALL
    SELECT c.left_id, list(DISTINCT onward.right_id), list_concat(any_value(seen), list(DISTINCT onward.right_id)),
        any_value(n_hops) + 2
    FROM (SELECT left_id, unnest(frontier) AS right_id, seen, n_hops FROM chains) c
    JOIN gold back ON back.right_id = c.right_id
    JOIN gold onward ON onward.left_id = back.left_id
    WHERE NOT list_contains(seen, onward.right_id)
    GROUP BY c.left_id
)
SELECT left_id, right_id, min(left_id) OVER (PARTITION BY right_id) AS group_id, n_hops
FROM (SELECT left_id, unnest(frontier) AS right_id, n_hops FROM chains)
QUALIFY n_hops > 1
