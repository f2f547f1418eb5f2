-- One row per counted token with the running count of its word in its window.
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM text_lines WHERE value IS NOT NULL),
timed AS (SELECT *, epoch_us("timestamp") // 1000 AS ts FROM recs),
graced AS (SELECT *, ts - ts % 60000 AS window_start,
                  max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS m
           FROM timed),
counted AS (SELECT * FROM graced WHERE NOT (window_start + 60000 <= m - 86340000)),
arr AS (SELECT topic, "partition", "offset", window_start, CASE WHEN value = '' THEN [''] ELSE list_filter(regexp_split_to_array(lower(replace(value, 'İ', 'i' || chr(775))), '[^\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}]+'), lambda w, i: w <> '' OR (i = 1 AND regexp_matches(value, '[\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}]'))) END AS toks FROM counted),
pos AS (SELECT topic, "partition", "offset", window_start, unnest(range(len(toks))) AS i, toks FROM arr),
t AS (SELECT topic, "partition", "offset", CAST(i AS INTEGER) AS position, toks[i + 1] AS word, window_start FROM pos)
SELECT *, row_number() OVER (PARTITION BY word, window_start ORDER BY topic, "partition", "offset", position) AS count
FROM t
