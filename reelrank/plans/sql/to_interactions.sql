SELECT member_id, film_id, CAST(rating AS DOUBLE) AS rating FROM film_ratings WHERE rating IS NOT NULL
