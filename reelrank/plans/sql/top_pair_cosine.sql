WITH ranked AS (
  SELECT member_id, film_id, row_number() OVER (PARTITION BY member_id ORDER BY score DESC, film_id) AS rank
  FROM (SELECT m.member_id, f.film_id, list_reduce(list_transform(list_zip(m.features, f.features), lambda p: p[1]::DOUBLE * p[2]::DOUBLE), lambda x, y: x + y) AS score FROM member_factors m, film_factors f)),
top2 AS (
  SELECT member_id, max(film_id) FILTER (WHERE rank = 1) AS first_film_id, max(film_id) FILTER (WHERE rank = 2) AS second_film_id
  FROM ranked WHERE rank <= 2 GROUP BY member_id HAVING count(*) = 2)
SELECT t.member_id, t.first_film_id, t.second_film_id,
       CASE WHEN sqrt(list_reduce(list_transform(a.features, lambda v: v::DOUBLE * v::DOUBLE), lambda x, y: x + y)) = 0 THEN NULL ELSE list_reduce(list_transform(list_zip(a.features, a.features), lambda p: p[1]::DOUBLE * p[2]::DOUBLE), lambda x, y: x + y) / (sqrt(list_reduce(list_transform(a.features, lambda v: v::DOUBLE * v::DOUBLE), lambda x, y: x + y)) * sqrt(list_reduce(list_transform(a.features, lambda v: v::DOUBLE * v::DOUBLE), lambda x, y: x + y))) END AS self_cosine,
       CASE WHEN sqrt(list_reduce(list_transform(a.features, lambda v: v::DOUBLE * v::DOUBLE), lambda x, y: x + y)) = 0 OR sqrt(list_reduce(list_transform(b.features, lambda v: v::DOUBLE * v::DOUBLE), lambda x, y: x + y)) = 0 THEN NULL ELSE list_reduce(list_transform(list_zip(a.features, b.features), lambda p: p[1]::DOUBLE * p[2]::DOUBLE), lambda x, y: x + y) / (sqrt(list_reduce(list_transform(a.features, lambda v: v::DOUBLE * v::DOUBLE), lambda x, y: x + y)) * sqrt(list_reduce(list_transform(b.features, lambda v: v::DOUBLE * v::DOUBLE), lambda x, y: x + y))) END AS pair_cosine
FROM top2 t
JOIN film_factors a ON a.film_id = t.first_film_id
JOIN film_factors b ON b.film_id = t.second_film_id
