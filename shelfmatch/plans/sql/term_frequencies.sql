SELECT side, id, token, n AS occurrences, n / sum(n) OVER (PARTITION BY side, id) AS tf FROM counts
