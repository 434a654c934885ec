WITH p AS (
  SELECT CAST(r.rating AS DOUBLE) AS a, list_reduce(list_transform(list_zip(m.features, f.features), lambda p: p[1]::DOUBLE * p[2]::DOUBLE), lambda x, y: x + y) AS p
  FROM film_ratings r
  JOIN member_factors m ON m.member_id = r.member_id
  JOIN film_factors f ON f.film_id = r.film_id
  WHERE r.rating IS NOT NULL),
s AS (SELECT avg((a - p) * (a - p)) AS mse, avg(abs(a - p)) AS mae, var_pop(a) AS va, avg(a) AS ma, count(*) AS n FROM p)
SELECT mse, sqrt(mse) AS rmse, mae, CASE WHEN va <> 0 THEN 1 - mse / va END AS r2,
       (SELECT avg((p - s.ma) * (p - s.ma)) FROM p) AS explained_variance, n
FROM s
