SELECT film_id, CASE WHEN title IS NULL THEN NULL ELSE split_part(title, '(', 1) END AS title_clean FROM films
