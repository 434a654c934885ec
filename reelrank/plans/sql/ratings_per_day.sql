SELECT CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS ratings, avg(rating) AS mean_rating
FROM film_ratings WHERE rating BETWEEN 1 AND 5 AND ts > 0
GROUP BY 1 ORDER BY 1
