SELECT rating, count(*) AS n FROM film_ratings GROUP BY rating ORDER BY rating NULLS FIRST
