WITH prices AS (
    SELECT side, id,
        nullif(try_cast(regexp_extract(price, '^ *([0-9]{1,9}(\.[0-9]{1,2})?) *$', 1) AS DECIMAL(11, 2)), 0) AS amount
    FROM records
)
SELECT left_id, l.amount AS own_price, count(*) AS n_offers, min(r.amount) AS min_price, max(r.amount) AS max_price,
    sum((r.amount < l.amount)::INT)::BIGINT AS n_cheaper
FROM matches
JOIN prices l ON l.side = 'left' AND l.id = left_id
JOIN prices r ON r.side = 'right' AND r.id = right_id
WHERE r.amount IS NOT NULL
GROUP BY left_id, l.amount
