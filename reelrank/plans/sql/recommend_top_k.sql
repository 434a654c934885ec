SELECT * FROM (
  SELECT member_id, CAST(row_number() OVER (PARTITION BY member_id ORDER BY score DESC, film_id) AS INTEGER) AS rank,
         film_id, score
  FROM (SELECT m.member_id, f.film_id, list_reduce(list_transform(list_zip(m.features, f.features), lambda p: p[1]::DOUBLE * p[2]::DOUBLE), lambda x, y: x + y) AS score FROM member_factors m, film_factors f))
WHERE rank <= 10
