-- All-time count of every word of the distinct non-null lines.
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM text_lines WHERE value IS NOT NULL),
toks AS (SELECT unnest(CASE WHEN value = '' THEN [''] ELSE list_filter(regexp_split_to_array(lower(replace(value, 'İ', 'i' || chr(775))), '[^\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}]+'), lambda w, i: w <> '' OR (i = 1 AND regexp_matches(value, '[\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}]'))) END) AS word FROM recs)
SELECT word, count(*) AS count FROM toks GROUP BY word
