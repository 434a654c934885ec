SELECT 'ratings' AS dataset, member_id, film_id, rating, ts, CAST(NULL AS INTEGER) AS age, NULL AS gender, NULL AS occupation, NULL AS zip_code,
       NULL AS title, NULL AS release_date, NULL AS video_release_date, NULL AS url, CAST(NULL AS INTEGER[]) AS genre_flags FROM film_ratings
UNION ALL
SELECT 'members', member_id, NULL, NULL, NULL, age, nullif(gender, ''), nullif(occupation, ''), nullif(zip_code, ''), NULL, NULL, NULL, NULL, NULL FROM members
WHERE NOT regexp_matches(concat_ws(' ', gender, occupation, zip_code), '[|\r\n]')
UNION ALL
SELECT 'films', NULL, film_id, NULL, NULL, NULL, NULL, NULL, NULL, nullif(title, ''), nullif(release_date, ''), nullif(video_release_date, ''), nullif(url, ''), genre_flags FROM films
WHERE NOT regexp_matches(concat_ws(' ', title, release_date, video_release_date, url), '[|\r\n]')
  AND len(genre_flags) = 19 AND len(list_filter(genre_flags, lambda x: x IN (0, 1))) = 19
