WITH latest AS (
  SELECT member_id, film_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id, film_id ORDER BY ts DESC, rating DESC) AS rn
    FROM film_ratings WHERE rating BETWEEN 1 AND 5 AND ts IS NOT NULL) WHERE rn = 1),
flags AS (SELECT film_id, unnest(genre_flags) AS flag, unnest(range(0, len(genre_flags))) AS genre_id FROM films),
people AS (
  SELECT member_id,
         CASE WHEN upper(trim(gender)) IN ('M', 'F') THEN upper(trim(gender)) END AS gender,
         CASE WHEN occupation IS NULL THEN NULL
              WHEN lower(trim(occupation)) IN (SELECT occupation FROM occupations) THEN lower(trim(occupation))
              ELSE 'other' END AS occupation,
         CASE WHEN age BETWEEN 1 AND 100 THEN CAST(age // 5 * 5 AS VARCHAR) END AS age
  FROM members),
rated AS (
  SELECT l.member_id, l.rating, g.genre_id, g.genre, p.gender, p.occupation, p.age
  FROM latest l JOIN flags f ON f.film_id = l.film_id AND f.flag = 1 JOIN genres g ON g.genre_id = f.genre_id
  LEFT JOIN people p ON p.member_id = l.member_id),
dimensions AS (
  SELECT 'all' AS dimension, CAST(NULL AS VARCHAR) AS audience, * FROM rated
  UNION ALL SELECT 'gender', gender, * FROM rated
  UNION ALL SELECT 'occupation', occupation, * FROM rated
  UNION ALL SELECT 'age', age, * FROM rated)
SELECT dimension, audience, CAST(genre_id AS INTEGER) AS genre_id, genre, count(*) AS ratings,
       count(DISTINCT member_id) AS raters, avg(rating) AS mean_rating
FROM dimensions GROUP BY ALL
