-- Every token of every distinct non-null line with its 0-based position.
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM text_lines WHERE value IS NOT NULL),
arr AS (SELECT topic, "partition", "offset", CASE WHEN value = '' THEN [''] ELSE list_filter(regexp_split_to_array(lower(replace(value, 'İ', 'i' || chr(775))), '[^\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}]+'), lambda w, i: w <> '' OR (i = 1 AND regexp_matches(value, '[\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}]'))) END AS toks FROM recs),
pos AS (SELECT topic, "partition", "offset", unnest(range(len(toks))) AS i, toks FROM arr)
SELECT topic, "partition", "offset", CAST(i AS INTEGER) AS position, toks[i + 1] AS word FROM pos
