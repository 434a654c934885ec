SELECT member_id, film_id, rating, ts, times FROM (
  SELECT member_id, film_id, rating, ts,
         row_number() OVER (PARTITION BY member_id, film_id ORDER BY ts DESC, rating DESC) AS rn,
         count(*) OVER (PARTITION BY member_id, film_id) AS times
  FROM film_ratings WHERE rating BETWEEN 1 AND 5 AND ts IS NOT NULL)
WHERE rn = 1
