SELECT r.member_id, r.film_id, r.rating, r.ts,
       CASE WHEN m.member_id IS NULL AND f.film_id IS NULL THEN 'both'
            WHEN m.member_id IS NULL THEN 'member' ELSE 'film' END AS missing
FROM film_ratings r
LEFT JOIN members m ON m.member_id = r.member_id
LEFT JOIN films f ON f.film_id = r.film_id
WHERE m.member_id IS NULL OR f.film_id IS NULL
