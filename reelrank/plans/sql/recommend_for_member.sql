SELECT r.rank, r.film_id, t.title, r.score FROM (
  SELECT CAST(row_number() OVER (ORDER BY score DESC, film_id) AS INTEGER) AS rank, film_id, score
  FROM (SELECT f.film_id, list_reduce(list_transform(list_zip(m.features, f.features), lambda p: p[1]::DOUBLE * p[2]::DOUBLE), lambda x, y: x + y) AS score FROM member_factors m, film_factors f
        WHERE m.member_id = (SELECT min(member_id) FROM member_factors))) r
LEFT JOIN films t ON t.film_id = r.film_id
WHERE r.rank <= 10
