loaded AS (
    SELECT 'left' AS side, * FROM left_products
    UNION ALL
    SELECT 'right', * FROM right_products
),
records AS (
    SELECT *, regexp_extract_all(lower(concat_ws(' ', title, description, manufacturer)), '[a-z0-9_]+') AS words
    FROM loaded
    WHERE id IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY side, id)
),
left_records AS (SELECT * FROM records WHERE side = 'left'),
right_records AS (SELECT * FROM records WHERE side = 'right'),
occurrences AS (
    SELECT *
    FROM (SELECT side, id, unnest(words) AS token, generate_subscripts(words, 1) AS place FROM records)
    WHERE token NOT IN (SELECT word FROM stop_words)
),
corpus AS (
    SELECT side, id, row_no, coalesce(tokens, []) AS tokens
    FROM records
    LEFT JOIN (SELECT side, id, list(token ORDER BY place) AS tokens FROM occurrences GROUP BY ALL) USING (side, id)
),
counts AS (SELECT side, id, token, count(*) AS n FROM occurrences GROUP BY ALL),
dictionary AS (
    SELECT token, count(*) AS df, (SELECT count(*) FROM records) / count(*) AS idf FROM counts GROUP BY token
),
weights AS (
    SELECT side, id, token, df, n / sum(n) OVER (PARTITION BY side, id) * idf AS weight
    FROM counts JOIN dictionary USING (token)
),
units AS (SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY side, id)) AS unit FROM weights),
shared_tokens AS (
    SELECT l.id AS left_id, r.id AS right_id, token, l.df, l.unit * r.unit AS contribution
    FROM units l JOIN units r USING (token)
    WHERE l.side = 'left' AND r.side = 'right'
),
scores AS (
    SELECT left_id, right_id, sum(contribution) AS similarity, round(sum(contribution), 9) AS rounded,
        (round(sum(contribution) * 1e9)::BIGINT // 10000000)::INT AS bin
    FROM shared_tokens
    GROUP BY left_id, right_id
),
matches AS (SELECT left_id, right_id, similarity FROM scores WHERE rounded >= 0.5),
gold AS (SELECT DISTINCT left_id, right_id FROM gold_pairs WHERE left_id IS NOT NULL AND right_id IS NOT NULL),
known_gold AS (
    SELECT * FROM gold
    WHERE left_id IN (SELECT id FROM left_records) AND right_id IN (SELECT id FROM right_records)
),
-- Every pair that is scored or gold.
labelled AS (
    SELECT left_id, right_id, coalesce(bin, 0) AS bin, g.left_id IS NOT NULL AS is_gold
    FROM scores FULL JOIN gold g USING (left_id, right_id)
),
steps AS (SELECT range::INT AS step FROM range(1, 101)),
links AS (
    SELECT 'left:' || left_id AS a, 'right:' || right_id AS b FROM matches
    UNION ALL
    SELECT 'right:' || right_id, 'left:' || left_id FROM matches
),
reachable(side, id, label) AS (
    SELECT side, id, side || ':' || id FROM records
    UNION
    SELECT side, id, b FROM reachable JOIN links ON a = label
),
clusters AS (SELECT side, id, min(label) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY ALL),
updates AS (
    SELECT DISTINCT *, coalesce(changed_at, received_at) AS effective_at FROM listing_updates WHERE id IS NOT NULL
),
latest_updates AS (
    SELECT * FROM updates QUALIFY row_number() OVER (PARTITION BY id ORDER BY effective_at DESC, update_id DESC) = 1
),
update_counts AS (
    SELECT update_id, token, count(*) AS n
    FROM (
        SELECT update_id,
            unnest(regexp_extract_all(lower(concat_ws(' ', title, description, manufacturer)), '[a-z0-9_]+')) AS token
        FROM updates
        WHERE NOT is_deleted
    )
    WHERE token NOT IN (SELECT word FROM stop_words)
    GROUP BY ALL
),
update_matches AS (
    SELECT update_id, l.id AS left_id, sum(l.unit * u.unit) AS similarity
    FROM (
        SELECT update_id, token, n * idf / sqrt(sum((n * idf) ** 2) OVER (PARTITION BY update_id)) AS unit
        FROM update_counts JOIN dictionary USING (token)
    ) u
    JOIN units l USING (token)
    WHERE l.side = 'left'
    GROUP BY update_id, l.id
    HAVING round(similarity, 9) >= 0.5
),
supplied AS (
    SELECT * FROM term_vectors WHERE id IS NOT NULL QUALIFY row_no = max(row_no) OVER (PARTITION BY side, id)
),
supplied_weights AS (
    SELECT side, id, entry.token AS token, sum(entry.weight) AS weight
    FROM (SELECT side, id, unnest(terms) AS entry FROM supplied)
    WHERE entry.token IS NOT NULL AND isfinite(entry.weight)
    GROUP BY ALL
),
supplied_norms AS (
    SELECT side, id, sqrt(coalesce(sum(weight * weight), 0)) AS norm
    FROM supplied LEFT JOIN supplied_weights USING (side, id)
    GROUP BY ALL
),
supplied_dots AS (
    SELECT l.id AS left_id, r.id AS right_id, sum(l.weight * r.weight) AS dot
    FROM supplied_weights l JOIN supplied_weights r USING (token)
    WHERE l.side = 'left' AND r.side = 'right'
    GROUP BY ALL
)
