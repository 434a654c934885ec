SELECT CASE WHEN regexp_full_match(right(release_date, 4), '[+-]?[0-9]+')
            THEN CAST(right(release_date, 4) AS INTEGER) ELSE 1900 END AS year,
       count(*) AS n
FROM films GROUP BY 1 ORDER BY 1
