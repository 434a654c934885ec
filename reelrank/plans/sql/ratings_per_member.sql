SELECT member_id, count(*) AS n FROM film_ratings GROUP BY member_id ORDER BY n, member_id
