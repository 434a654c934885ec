SELECT member_id, film_id, rating, ts,
       CAST(floor((row_number() OVER (ORDER BY ts NULLS FIRST, member_id NULLS FIRST, film_id NULLS FIRST, rating NULLS FIRST) - 1) * 5
                  / count(*) OVER ()) AS INTEGER) + 1 AS fold
FROM film_ratings
