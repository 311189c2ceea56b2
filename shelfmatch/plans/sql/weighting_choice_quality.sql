WITH choices AS (SELECT unnest(['ratio', 'log', 'none']) AS weighting),
weighted AS (
    SELECT weighting, side, id, token,
        n * CASE weighting WHEN 'ratio' THEN idf WHEN 'log' THEN ln(idf) ELSE 1 END AS weight
    FROM choices, counts JOIN dictionary USING (token)
),
scaled AS (
    SELECT *, weight / nullif(sqrt(sum(weight * weight) OVER (PARTITION BY weighting, side, id)), 0) AS unit
    FROM weighted
),
predicted AS (
    SELECT weighting, l.id AS left_id, r.id AS right_id
    FROM scaled l JOIN scaled r USING (weighting, token)
    WHERE l.side = 'left' AND r.side = 'right'
    GROUP BY weighting, l.id, r.id
    HAVING round(sum(l.unit * r.unit), 9) >= 0.7
),
confusion AS (
    SELECT weighting, count(g.left_id) AS tp, count(p.left_id) - tp AS fp, (SELECT count(*) FROM gold) - tp AS fn
    FROM choices LEFT JOIN predicted p USING (weighting) LEFT JOIN gold g USING (left_id, right_id)
    GROUP BY weighting
)
SELECT *, 2 * nullif(tp, 0) / (2 * tp + fp + fn) AS f_measure FROM confusion
