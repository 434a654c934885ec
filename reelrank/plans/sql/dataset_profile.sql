SELECT 'rating' AS series, CAST(rating AS BIGINT) AS bucket, count(*) AS n FROM film_ratings GROUP BY rating
UNION ALL
SELECT 'member', member_id, count(*) FROM film_ratings GROUP BY member_id
UNION ALL
SELECT 'year', CASE WHEN regexp_full_match(right(release_date, 4), '[+-]?[0-9]+')
                    THEN CAST(right(release_date, 4) AS BIGINT) ELSE 1900 END, count(*)
FROM films GROUP BY 2
UNION ALL
SELECT 'age', b.x, (SELECT count(*) FROM members WHERE age >= b.x AND age < b.x + 5) FROM range(0, 85, 5) AS b(x)
