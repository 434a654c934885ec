SELECT 'member' AS kind, member_id AS id, count(*) AS ratings FROM film_ratings
WHERE member_id NOT IN (SELECT member_id FROM member_factors) GROUP BY member_id
UNION ALL
SELECT 'film', film_id, count(*) FROM film_ratings
WHERE film_id NOT IN (SELECT film_id FROM film_factors) GROUP BY film_id
