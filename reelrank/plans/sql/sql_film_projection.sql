SELECT film_id,
       CASE WHEN regexp_full_match(right(release_date, 4), '[+-]?[0-9]+') THEN CAST(right(release_date, 4) AS INTEGER) ELSE 1900 END AS year,
       CASE WHEN title IS NULL THEN NULL ELSE split_part(title, '(', 1) END AS title_clean
FROM films
