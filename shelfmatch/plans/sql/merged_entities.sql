WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cluster_id, manufacturer) AS n_same_maker
    FROM clusters JOIN records USING (side, id)
)
SELECT cluster_id, count(*) FILTER (side = 'left') AS n_left, count(*) FILTER (side = 'right') AS n_right,
    first(title ORDER BY length(title) DESC, title) FILTER (title != '') AS title,
    first(manufacturer ORDER BY n_same_maker DESC, manufacturer) FILTER (manufacturer != '') AS manufacturer
FROM members
GROUP BY cluster_id
