WITH versions AS (
    SELECT side, id, count(DISTINCT (title, description, manufacturer, price)) AS n_versions,
        count(*) OVER (PARTITION BY id) AS n_sides
    FROM loaded
    GROUP BY side, id
)
SELECT s.side, count(l.row_no) AS n_rows, count(l.row_no) - count(l.id) AS n_null_ids, count(r.id) AS n_records,
    count(l.id) - count(r.id) AS n_replaced,
    count(*) FILTER (n_versions > 1) AS n_conflicting,
    count(*) FILTER (n_sides > 1) AS n_shared_ids,
    count(r.id) FILTER (replace(coalesce(r.title, ''), ' ', '') = '') AS n_blank_title,
    count(r.id) FILTER (replace(coalesce(r.description, ''), ' ', '') = '') AS n_blank_description,
    count(r.id) FILTER (replace(coalesce(r.manufacturer, ''), ' ', '') = '') AS n_blank_manufacturer
FROM (VALUES ('left'), ('right')) s(side)
LEFT JOIN loaded l ON l.side = s.side
LEFT JOIN records r ON r.side = l.side AND r.row_no = l.row_no
LEFT JOIN versions v ON v.side = r.side AND v.id = r.id
GROUP BY s.side
