SELECT member_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS ratings, count(DISTINCT film_id) AS films,
       avg(rating) AS mean_rating
FROM film_ratings WHERE rating BETWEEN 1 AND 5 AND ts IS NOT NULL
GROUP BY member_id
