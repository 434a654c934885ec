WITH best AS (
  SELECT member_id, film_id, rank FROM (
    SELECT member_id, film_id, CAST(row_number() OVER (PARTITION BY member_id ORDER BY score DESC, film_id) AS INTEGER) AS rank
    FROM (SELECT m.member_id, f.film_id, list_reduce(list_transform(list_zip(m.features, f.features), lambda p: p[1]::DOUBLE * p[2]::DOUBLE), lambda x, y: x + y) AS score FROM member_factors m, film_factors f))
  WHERE rank <= 10),
vectors AS (
  SELECT film_id, features::DOUBLE[] AS v FROM film_factors WHERE list_inner_product(features::DOUBLE[], features::DOUBLE[]) > 0),
liked AS (
  SELECT member_id, film_id, v FROM (
    SELECT member_id, film_id, rating, row_number() OVER (PARTITION BY member_id, film_id ORDER BY ts DESC, rating DESC) AS rn
    FROM film_ratings WHERE rating BETWEEN 1 AND 5 AND ts IS NOT NULL)
  JOIN vectors USING (film_id)
  WHERE rn = 1 AND rating >= 4),
reasons AS (
  SELECT *, row_number() OVER (PARTITION BY member_id, rank ORDER BY similarity DESC, because_film_id) AS place FROM (
    SELECT b.member_id, b.rank, l.film_id AS because_film_id, list_cosine_similarity(a.v, l.v) AS similarity
    FROM best b JOIN vectors a ON a.film_id = b.film_id JOIN liked l ON l.member_id = b.member_id AND l.film_id <> b.film_id))
SELECT b.member_id, b.rank, b.film_id, t.title, r.because_film_id, w.title AS because_title, r.similarity
FROM best b
LEFT JOIN films t ON t.film_id = b.film_id
LEFT JOIN reasons r ON r.member_id = b.member_id AND r.rank = b.rank AND r.place = 1
LEFT JOIN films w ON w.film_id = r.because_film_id
