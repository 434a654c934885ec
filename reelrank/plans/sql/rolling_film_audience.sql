WITH valid AS (SELECT film_id, member_id, CAST(to_timestamp(ts) AS DATE) AS day FROM film_ratings
      WHERE rating BETWEEN 1 AND 5 AND ts > 0 AND ts < 253402300800),
days AS (SELECT DISTINCT film_id, day FROM valid)
SELECT d.film_id, d.day, count(*) AS ratings, count(DISTINCT v.member_id) AS raters
FROM days d JOIN valid v ON v.film_id = d.film_id AND v.day BETWEEN d.day - 27 AND d.day GROUP BY ALL
