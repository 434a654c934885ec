SELECT film_id, count(*) AS n FROM film_ratings GROUP BY film_id ORDER BY n, film_id
