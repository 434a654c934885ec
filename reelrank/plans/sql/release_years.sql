SELECT film_id, release_date,
       CASE WHEN regexp_full_match(right(release_date, 4), '[+-]?[0-9]+') THEN CAST(right(release_date, 4) AS INTEGER) ELSE 1900 END AS year
FROM films
