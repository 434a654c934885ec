SELECT member_id, film_id, rating, ts,
       CASE WHEN row_number() OVER (PARTITION BY member_id ORDER BY ts NULLS FIRST, film_id NULLS FIRST, rating NULLS FIRST) BETWEEN 1 AND 10
            THEN 'test' ELSE 'train' END AS split
FROM film_ratings
