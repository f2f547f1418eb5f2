-- Per text partition: copies, null, empty and tokenless lines, tokens and dropped records.
WITH rows_ AS (SELECT topic, "partition", count(*) AS rows FROM text_lines GROUP BY ALL),
d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM text_lines),
per AS (SELECT topic, "partition", count(*) AS records,
               count(*) FILTER (WHERE value IS NULL) AS null_values,
               count(*) FILTER (WHERE value = '') AS empty_values,
               count(*) FILTER (WHERE value <> '' AND NOT regexp_matches(value, '[\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}]')) AS tokenless,
               coalesce(sum(CASE WHEN value IS NOT NULL THEN len(CASE WHEN value = '' THEN [''] ELSE list_filter(regexp_split_to_array(lower(replace(value, 'İ', 'i' || chr(775))), '[^\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}]+'), lambda w, i: w <> '' OR (i = 1 AND regexp_matches(value, '[\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}]'))) END) END), 0) AS tokens
        FROM d GROUP BY ALL),
recs AS (SELECT * FROM d WHERE value IS NOT NULL),
timed AS (SELECT *, epoch_us("timestamp") // 1000 AS ts FROM recs),
graced AS (SELECT *, ts - ts % 60000 AS window_start,
                  max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS m
           FROM timed),
dr AS (SELECT topic, "partition", count(*) FILTER (WHERE window_start + 60000 <= m - 86340000) AS dropped FROM graced GROUP BY ALL)
SELECT r.topic, r."partition", r.rows, coalesce(p.records, 0) AS records, coalesce(p.null_values, 0) AS null_values,
       coalesce(p.empty_values, 0) AS empty_values, coalesce(p.tokenless, 0) AS tokenless,
       CAST(coalesce(p.tokens, 0) AS BIGINT) AS tokens, coalesce(dr.dropped, 0) AS dropped
FROM rows_ r LEFT JOIN per p USING (topic, "partition") LEFT JOIN dr USING (topic, "partition")
