WITH ranked AS (SELECT m.member_id, f.film_id, row_number() OVER (PARTITION BY m.member_id ORDER BY list_reduce(list_transform(list_zip(m.features, f.features), lambda p: p[1]::DOUBLE * p[2]::DOUBLE), lambda x, y: x + y) DESC, f.film_id) AS rnk FROM member_factors m, film_factors f WHERE m.member_id IN (SELECT member_id FROM film_ratings)),
rel AS (SELECT DISTINCT r.member_id, r.film_id FROM film_ratings r WHERE r.member_id IN (SELECT member_id FROM member_factors)),
n AS (SELECT member_id, count(*) AS n FROM rel GROUP BY member_id),
hits AS (SELECT rel.member_id, ranked.rnk, row_number() OVER (PARTITION BY rel.member_id ORDER BY ranked.rnk) AS h
         FROM rel JOIN ranked ON ranked.member_id = rel.member_id AND ranked.film_id = rel.film_id),
per AS (SELECT n.member_id, n.n,
               coalesce(sum(h / rnk) FILTER (WHERE rnk <= 10), 0) / least(n.n, 10) AS apk,
               coalesce(count(rnk) FILTER (WHERE rnk <= 10), 0) / 10.0 AS prec,
               coalesce(sum(h / rnk), 0) / n.n AS ap,
               coalesce(sum(1.0 / log2(rnk + 1)) FILTER (WHERE rnk <= 10), 0)
                 / list_reduce(list_transform(range(1, least(n.n, 10) + 1), lambda i: 1.0 / log2(i + 1)), lambda x, y: x + y) AS ndcg
        FROM n LEFT JOIN hits ON hits.member_id = n.member_id GROUP BY n.member_id, n.n)
SELECT member_id, apk AS ap FROM per
