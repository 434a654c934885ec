WITH l AS (SELECT *, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS l FROM rating_feed),
f AS (SELECT *, list_transform(string_split(l, chr(9)), lambda x: trim(x, ' ')) AS f FROM l),
p AS (SELECT *,
        CASE WHEN trim(l, ' ') = '' THEN 'blank'
             WHEN lower(f[1]) = 'user id' THEN 'header'
             WHEN len(f) < 4 THEN 'field_count'
             WHEN NOT (regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
                   AND regexp_full_match(f[2], '[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
                   AND regexp_full_match(f[3], '[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
                   AND regexp_full_match(f[4], '[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL) THEN 'not_integer'
             WHEN TRY_CAST(f[3] AS BIGINT) NOT BETWEEN 1 AND 5 THEN 'rating_range' END AS reason
      FROM f),
e AS (SELECT CAST(f[1] AS BIGINT) AS member_id, CAST(f[2] AS BIGINT) AS film_id, CAST(f[3] AS INTEGER) AS rating,
       CAST(f[4] AS BIGINT) AS ts, min(received_at) AS received_at
FROM p WHERE reason IS NULL GROUP BY 1, 2, 3, 4),
u AS (SELECT member_id, film_id, rating, ts, 0 AS feed FROM film_ratings WHERE rating BETWEEN 1 AND 5 AND ts IS NOT NULL
      UNION ALL SELECT member_id, film_id, rating, ts, 1 FROM e)
SELECT member_id, film_id, rating, ts, CASE WHEN feed = 1 THEN 'feed' ELSE 'table' END AS source FROM (
  SELECT *, row_number() OVER (PARTITION BY member_id, film_id ORDER BY ts DESC, feed DESC, rating DESC) AS rn FROM u)
WHERE rn = 1
