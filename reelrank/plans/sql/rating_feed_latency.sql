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
      FROM f)
SELECT source_file, min(received_at) AS received_at, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS accepted, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       avg(CASE WHEN reason IS NULL THEN epoch(received_at)::BIGINT - TRY_CAST(f[4] AS BIGINT) END) AS mean_delay_seconds,
       max(CASE WHEN reason IS NULL THEN epoch(received_at)::BIGINT - TRY_CAST(f[4] AS BIGINT) END) AS max_delay_seconds
FROM p GROUP BY source_file
