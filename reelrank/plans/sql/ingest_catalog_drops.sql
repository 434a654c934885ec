WITH l AS (SELECT *, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS l FROM catalog_drops),
f AS (SELECT *, string_split(l, '|') AS f FROM l),
p AS (SELECT *,
        CASE WHEN l = '' THEN 'blank'
             WHEN lower(f[1]) = 'film id' THEN 'header'
             WHEN len(f) < 24 THEN 'field_count'
             WHEN NOT (regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL) THEN 'bad_id'
             WHEN len(list_filter(f[6:24], lambda x: x NOT IN ('0', '1'))) > 0 THEN 'bad_flag' END AS reason
      FROM f)
SELECT file, line_no, CAST(f[1] AS BIGINT) AS film_id, nullif(f[2], '') AS title, nullif(f[3], '') AS release_date,
       nullif(f[4], '') AS video_release_date, nullif(f[5], '') AS url,
       list_transform(f[6:24], lambda x: CAST(x AS INTEGER)) AS genre_flags
FROM p WHERE reason IS NULL
