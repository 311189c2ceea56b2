WITH weighted AS (SELECT id, token, n / count(*) OVER (PARTITION BY token) AS weight FROM counts WHERE side = 'right'),
scaled AS (SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY id)) AS unit FROM weighted)
SELECT a.id AS id_a, b.id AS id_b, sum(a.unit * b.unit) AS similarity
FROM scaled a JOIN scaled b USING (token)
WHERE a.id < b.id
GROUP BY a.id, b.id
HAVING round(similarity, 9) >= 0.9
