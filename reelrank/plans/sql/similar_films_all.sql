SELECT * FROM (
  SELECT film_id, CAST(row_number() OVER (PARTITION BY film_id ORDER BY similarity DESC NULLS LAST, similar_film_id) AS INTEGER) AS rank,
         similar_film_id, similarity
  FROM (SELECT m.film_id, f.film_id AS similar_film_id, CASE WHEN sqrt(list_reduce(list_transform(m.features, lambda v: v::DOUBLE * v::DOUBLE), lambda x, y: x + y)) = 0 OR sqrt(list_reduce(list_transform(f.features, lambda v: v::DOUBLE * v::DOUBLE), lambda x, y: x + y)) = 0 THEN NULL ELSE list_reduce(list_transform(list_zip(m.features, f.features), lambda p: p[1]::DOUBLE * p[2]::DOUBLE), lambda x, y: x + y) / (sqrt(list_reduce(list_transform(m.features, lambda v: v::DOUBLE * v::DOUBLE), lambda x, y: x + y)) * sqrt(list_reduce(list_transform(f.features, lambda v: v::DOUBLE * v::DOUBLE), lambda x, y: x + y))) END AS similarity FROM film_factors m, film_factors f))
WHERE rank <= 10
