WITH q AS (SELECT min(member_id) AS member_id FROM member_factors),
top AS (SELECT film_id, row_number() OVER (ORDER BY score DESC, film_id) AS rnk
        FROM (SELECT f.film_id, list_reduce(list_transform(list_zip(m.features, f.features), lambda p: p[1]::DOUBLE * p[2]::DOUBLE), lambda x, y: x + y) AS score FROM member_factors m, film_factors f WHERE m.member_id = (SELECT member_id FROM q))
        QUALIFY rnk <= 10),
rel AS (SELECT DISTINCT film_id FROM film_ratings WHERE member_id = (SELECT member_id FROM q)),
hits AS (SELECT top.rnk, row_number() OVER (ORDER BY top.rnk) AS h FROM top JOIN rel ON rel.film_id = top.film_id)
SELECT (SELECT member_id FROM q) AS member_id,
       CASE WHEN (SELECT count(*) FROM rel) = 0 THEN 1.0
            ELSE coalesce((SELECT sum(h / rnk) FROM hits), 0) / least((SELECT count(*) FROM rel), 10) END AS ap
