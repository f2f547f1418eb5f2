-- Newest last-seen record per topic, partition and key by offset; a null value deletes the key.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM device_last_seen),
newest AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn FROM d)
SELECT key, topic, "partition", "offset", epoch_us("timestamp") // 1000 AS "timestamp", value
FROM newest WHERE rn = 1 AND value IS NOT NULL
