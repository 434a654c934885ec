WITH t AS (SELECT film_id, title, CASE WHEN title IS NULL THEN NULL
            WHEN split_part(title, '(', 1) <> '' AND rtrim(split_part(title, '(', 1), ' ') = '' THEN CAST([] AS VARCHAR[])
            ELSE string_split(rtrim(split_part(title, '(', 1), ' '), ' ') END AS tokens FROM films),
v AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id
      FROM (SELECT DISTINCT unnest(tokens) AS term FROM t)),
e AS (SELECT film_id, unnest(tokens) AS term FROM t)
SELECT t.film_id,
       CASE WHEN t.title IS NULL THEN NULL
            ELSE coalesce((SELECT list_sort(list(DISTINCT v.term_id)) FROM e JOIN v ON v.term = e.term WHERE e.film_id = t.film_id), CAST([] AS INTEGER[])) END AS term_ids,
       CAST((SELECT count(*) FROM v) AS INTEGER) AS size
FROM t
