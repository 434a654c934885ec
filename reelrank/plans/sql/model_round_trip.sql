SELECT 'member' AS kind, member_id AS id, features FROM member_factors
UNION ALL
SELECT 'film', film_id, features FROM film_factors
