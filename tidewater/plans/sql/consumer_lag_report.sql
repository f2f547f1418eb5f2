-- Each group's latest committed offset against the end of the partition's log.
WITH latest AS (
  SELECT group_id, topic, "partition", committed_offset, epoch_us(commit_time) // 1000 AS last_commit_time,
         row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY commit_time DESC, committed_offset DESC) AS rn
  FROM consumer_commits),
logs AS (
  SELECT topic, "partition", "offset" FROM text_lines WHERE topic = 'text-input'
  UNION ALL SELECT topic, "partition", "offset" FROM device_log WHERE topic = 'device-log'
  UNION ALL SELECT topic, "partition", "offset" FROM device_last_seen WHERE topic = 'device-last-seen'),
ends AS (SELECT topic, "partition", max("offset") + 1 AS log_end_offset FROM logs GROUP BY ALL)
SELECT l.group_id, l.topic, l."partition", l.committed_offset, e.log_end_offset,
       e.log_end_offset - l.committed_offset AS lag, l.last_commit_time
FROM latest l LEFT JOIN ends e USING (topic, "partition") WHERE l.rn = 1
