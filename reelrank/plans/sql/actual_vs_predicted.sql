SELECT r.member_id, r.film_id, CAST(r.rating AS DOUBLE) AS rating, list_reduce(list_transform(list_zip(m.features, f.features), lambda p: p[1]::DOUBLE * p[2]::DOUBLE), lambda x, y: x + y) AS prediction
FROM film_ratings r
JOIN member_factors m ON m.member_id = r.member_id
JOIN film_factors f ON f.film_id = r.film_id
WHERE r.rating IS NOT NULL
