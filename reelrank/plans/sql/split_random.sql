SELECT member_id, film_id, rating, ts,
       CASE WHEN CAST('0x' || substr(md5('0:' || CAST(member_id AS VARCHAR) || ':' || CAST(film_id AS VARCHAR)), 1, 8) AS BIGINT)
                 < 0.8 * 4294967296 THEN 'train' ELSE 'test' END AS split
FROM film_ratings
