SELECT bin, count(*) FILTER (is_gold) AS n_gold, count(*) FILTER (NOT is_gold) AS n_non_gold
FROM (SELECT range::INT AS bin FROM range(101)) LEFT JOIN labelled USING (bin)
GROUP BY bin
