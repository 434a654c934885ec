SELECT 'rating_null' AS problem, (SELECT count(*) FROM film_ratings WHERE rating IS NULL) AS rows
UNION ALL SELECT 'rating_out_of_range', (SELECT count(*) FROM film_ratings WHERE rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5)
UNION ALL SELECT 'ts_null', (SELECT count(*) FROM film_ratings WHERE ts IS NULL)
UNION ALL SELECT 'ts_not_positive', (SELECT count(*) FROM film_ratings WHERE ts <= 0)
UNION ALL SELECT 'unknown_member', (SELECT count(*) FROM film_ratings WHERE member_id NOT IN (SELECT member_id FROM members))
UNION ALL SELECT 'unknown_film', (SELECT count(*) FROM film_ratings WHERE film_id NOT IN (SELECT film_id FROM films))
UNION ALL SELECT 'exact_repeat', (SELECT count(*) FROM film_ratings)
    - (SELECT count(*) FROM (SELECT DISTINCT member_id, film_id, rating, ts FROM film_ratings))
UNION ALL SELECT 'repeated_pair', (SELECT count(*) FROM film_ratings)
    - (SELECT count(*) FROM (SELECT DISTINCT member_id, film_id FROM film_ratings))
