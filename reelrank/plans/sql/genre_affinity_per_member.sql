WITH v AS (SELECT * FROM film_ratings WHERE rating BETWEEN 1 AND 5),
fg AS (
  SELECT x.film_id, CAST(x.genre_id AS INTEGER) AS genre_id, g.genre
  FROM (SELECT film_id, unnest(genre_flags) AS flag, unnest(range(0, len(genre_flags))) AS genre_id FROM films) x
  JOIN genres g ON g.genre_id = x.genre_id
  WHERE x.flag = 1),
t AS (SELECT member_id, count(*) AS total FROM v GROUP BY member_id)
SELECT v.member_id, fg.genre_id, fg.genre, count(*) AS ratings, count(*) / any_value(t.total) AS share, avg(v.rating) AS mean_rating
FROM v JOIN fg ON fg.film_id = v.film_id JOIN t ON t.member_id = v.member_id
GROUP BY v.member_id, fg.genre_id, fg.genre
