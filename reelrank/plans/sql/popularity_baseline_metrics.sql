WITH pop AS (
  SELECT film_id, row_number() OVER (ORDER BY count(*) DESC, film_id) AS rnk FROM film_ratings GROUP BY film_id),
rel AS (SELECT DISTINCT member_id, film_id FROM film_ratings),
n AS (SELECT member_id, count(*) AS n FROM rel GROUP BY member_id),
hits AS (SELECT rel.member_id, pop.rnk, row_number() OVER (PARTITION BY rel.member_id ORDER BY pop.rnk) AS h
         FROM rel JOIN pop ON pop.film_id = rel.film_id),
per AS (SELECT n.member_id, n.n,
               coalesce(sum(h / rnk) FILTER (WHERE rnk <= 10), 0) / least(n.n, 10) AS apk,
               coalesce(count(rnk) FILTER (WHERE rnk <= 10), 0) / 10.0 AS prec,
               coalesce(sum(h / rnk), 0) / n.n AS ap,
               coalesce(sum(1.0 / log2(rnk + 1)) FILTER (WHERE rnk <= 10), 0)
                 / list_reduce(list_transform(range(1, least(n.n, 10) + 1), lambda i: 1.0 / log2(i + 1)), lambda x, y: x + y) AS ndcg
        FROM n LEFT JOIN hits ON hits.member_id = n.member_id GROUP BY n.member_id, n.n)
SELECT avg(apk) AS map_at_k, avg(prec) AS precision_at_k, avg(ap) AS mean_average_precision, avg(ndcg) AS ndcg_at_k, count(*) AS members FROM per
