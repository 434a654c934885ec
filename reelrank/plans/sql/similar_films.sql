SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY similarity DESC NULLS LAST, film_id) AS INTEGER) AS rank, film_id, similarity
  FROM (SELECT f.film_id, CASE WHEN sqrt(list_reduce(list_transform(m.features, lambda v: v::DOUBLE * v::DOUBLE), lambda x, y: x + y)) = 0 OR sqrt(list_reduce(list_transform(f.features, lambda v: v::DOUBLE * v::DOUBLE), lambda x, y: x + y)) = 0 THEN NULL ELSE list_reduce(list_transform(list_zip(m.features, f.features), lambda p: p[1]::DOUBLE * p[2]::DOUBLE), lambda x, y: x + y) / (sqrt(list_reduce(list_transform(m.features, lambda v: v::DOUBLE * v::DOUBLE), lambda x, y: x + y)) * sqrt(list_reduce(list_transform(f.features, lambda v: v::DOUBLE * v::DOUBLE), lambda x, y: x + y))) END AS similarity
        FROM film_factors f, (SELECT features FROM film_factors WHERE film_id = (SELECT min(film_id) FROM film_factors)) m))
WHERE rank <= 10
