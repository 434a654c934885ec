SELECT f.film_id, f.title, count(r.film_id) AS ratings, count(DISTINCT r.member_id) AS raters,
       avg(r.rating) AS mean_rating
FROM films f
LEFT JOIN (SELECT * FROM film_ratings WHERE rating BETWEEN 1 AND 5) r ON r.film_id = f.film_id
GROUP BY f.film_id, f.title
