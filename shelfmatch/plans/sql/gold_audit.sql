SELECT left_id, right_id, n_copies,
    left_id IN (SELECT id FROM left_records) AS left_known,
    right_id IN (SELECT id FROM right_records) AS right_known,
    count(*) OVER (PARTITION BY left_id) AS n_right_partners,
    count(*) OVER (PARTITION BY right_id) AS n_left_partners
FROM (SELECT left_id, right_id, count(*) AS n_copies FROM gold_pairs GROUP BY ALL)
WHERE left_id IS NOT NULL AND right_id IS NOT NULL
