WITH contents AS (
    SELECT id, NULL AS update_id, price, '-infinity'::TIMESTAMPTZ AS since FROM right_records
    UNION ALL
    SELECT id, update_id, price, effective_at FROM updates
    QUALIFY update_id = max(update_id) OVER (PARTITION BY id, effective_at)
),
versions AS (
    SELECT id, update_id, since,
        lead(since, 1, 'infinity'::TIMESTAMPTZ) OVER (PARTITION BY id ORDER BY since) AS till,
        nullif(try_cast(regexp_extract(price, '^ *([0-9]{1,9}(\.[0-9]{1,2})?) *$', 1) AS DECIMAL(11, 2)), 0) AS amount
    FROM contents
),
offers AS (
    SELECT left_id, since, till, amount FROM versions JOIN matches ON id = right_id WHERE update_id IS NULL
    UNION ALL
    SELECT left_id, since, till, amount FROM versions JOIN update_matches USING (update_id)
),
states AS (
    SELECT t.left_id, instant, count(amount) AS n_offers, min(amount) AS min_price
    FROM (SELECT DISTINCT left_id, unnest([since, till]) AS instant FROM offers) t
    LEFT JOIN offers o ON o.left_id = t.left_id AND since <= instant AND instant < till
    GROUP BY t.left_id, instant
),
changes AS (
    SELECT * FROM states
    WINDOW by_time AS (PARTITION BY left_id ORDER BY instant)
    QUALIFY n_offers IS DISTINCT FROM lag(n_offers) OVER by_time
        OR min_price IS DISTINCT FROM lag(min_price) OVER by_time
),
periods AS (SELECT *, lead(instant) OVER (PARTITION BY left_id ORDER BY instant) AS till FROM changes)
SELECT left_id, row_number() OVER (PARTITION BY left_id ORDER BY instant)::INT AS period,
    if(isfinite(instant), instant, NULL) AS valid_from, if(isfinite(till), till, NULL) AS valid_to, n_offers, min_price
FROM periods
WHERE n_offers > 0
