SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id
FROM (SELECT DISTINCT unnest(CASE WHEN title IS NULL THEN NULL
            WHEN split_part(title, '(', 1) <> '' AND rtrim(split_part(title, '(', 1), ' ') = '' THEN CAST([] AS VARCHAR[])
            ELSE string_split(rtrim(split_part(title, '(', 1), ' '), ' ') END) AS term FROM films)
