WITH fg AS (
  SELECT x.film_id, CAST(x.genre_id AS INTEGER) AS genre_id
  FROM (SELECT film_id, unnest(genre_flags) AS flag, unnest(range(0, len(genre_flags))) AS genre_id FROM films) x
  WHERE x.flag = 1),
v AS (SELECT * FROM film_ratings WHERE rating BETWEEN 1 AND 5)
SELECT g.genre_id, g.genre,
       (SELECT count(*) FROM fg WHERE fg.genre_id = g.genre_id) AS films,
       (SELECT count(*) FROM fg JOIN v ON v.film_id = fg.film_id WHERE fg.genre_id = g.genre_id) AS ratings,
       (SELECT count(DISTINCT v.member_id) FROM fg JOIN v ON v.film_id = fg.film_id WHERE fg.genre_id = g.genre_id) AS raters,
       (SELECT avg(v.rating) FROM fg JOIN v ON v.film_id = fg.film_id WHERE fg.genre_id = g.genre_id) AS mean_rating
FROM genres g
WHERE g.genre_id IN (SELECT genre_id FROM fg)
