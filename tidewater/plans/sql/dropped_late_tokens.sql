-- Records the windowed word count drops as too late, with their token counts.
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM text_lines WHERE value IS NOT NULL),
timed AS (SELECT *, epoch_us("timestamp") // 1000 AS ts FROM recs),
graced AS (SELECT *, ts - ts % 60000 AS window_start,
                  max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS m
           FROM timed)
SELECT topic, "partition", "offset", ts AS "timestamp", window_start, m - ts AS lateness_ms,
       CAST(len(CASE WHEN value = '' THEN [''] ELSE list_filter(regexp_split_to_array(lower(replace(value, 'İ', 'i' || chr(775))), '[^\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}]+'), lambda w, i: w <> '' OR (i = 1 AND regexp_matches(value, '[\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}]'))) END) AS BIGINT) AS tokens
FROM graced WHERE window_start + 60000 <= m - 86340000
