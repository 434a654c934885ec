SELECT p.member_id, p.film_id, list_reduce(list_transform(list_zip(m.features, f.features), lambda p: p[1]::DOUBLE * p[2]::DOUBLE), lambda x, y: x + y) AS prediction
FROM (SELECT DISTINCT member_id, film_id FROM film_ratings) p
JOIN member_factors m ON m.member_id = p.member_id
JOIN film_factors f ON f.film_id = p.film_id
