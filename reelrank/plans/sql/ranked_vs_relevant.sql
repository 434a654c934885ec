WITH ranked AS (SELECT m.member_id, f.film_id, row_number() OVER (PARTITION BY m.member_id ORDER BY list_reduce(list_transform(list_zip(m.features, f.features), lambda p: p[1]::DOUBLE * p[2]::DOUBLE), lambda x, y: x + y) DESC, f.film_id) AS rnk FROM member_factors m, film_factors f WHERE m.member_id IN (SELECT member_id FROM film_ratings)),
rel AS (SELECT DISTINCT r.member_id, r.film_id FROM film_ratings r WHERE r.member_id IN (SELECT member_id FROM member_factors))
SELECT rel.member_id, rel.film_id, CAST(ranked.rnk AS INTEGER) AS rank
FROM rel LEFT JOIN ranked ON ranked.member_id = rel.member_id AND ranked.film_id = rel.film_id
