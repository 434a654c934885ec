SELECT film_id, CASE WHEN title IS NULL THEN NULL
            WHEN split_part(title, '(', 1) <> '' AND rtrim(split_part(title, '(', 1), ' ') = '' THEN CAST([] AS VARCHAR[])
            ELSE string_split(rtrim(split_part(title, '(', 1), ' '), ' ') END AS tokens FROM films
