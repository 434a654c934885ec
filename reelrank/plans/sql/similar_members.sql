SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY similarity DESC NULLS LAST, member_id) AS INTEGER) AS rank, member_id, similarity
  FROM (SELECT f.member_id, CASE WHEN sqrt(list_reduce(list_transform(m.features, lambda v: v::DOUBLE * v::DOUBLE), lambda x, y: x + y)) = 0 OR sqrt(list_reduce(list_transform(f.features, lambda v: v::DOUBLE * v::DOUBLE), lambda x, y: x + y)) = 0 THEN NULL ELSE list_reduce(list_transform(list_zip(m.features, f.features), lambda p: p[1]::DOUBLE * p[2]::DOUBLE), lambda x, y: x + y) / (sqrt(list_reduce(list_transform(m.features, lambda v: v::DOUBLE * v::DOUBLE), lambda x, y: x + y)) * sqrt(list_reduce(list_transform(f.features, lambda v: v::DOUBLE * v::DOUBLE), lambda x, y: x + y))) END AS similarity
        FROM member_factors f, (SELECT features FROM member_factors WHERE member_id = (SELECT min(member_id) FROM member_factors)) m))
WHERE rank <= 10
