-- Where each group resumes every partition and how many distinct messages lie from there on.
WITH latest AS (
  SELECT group_id, topic, "partition", committed_offset AS resume_offset, epoch_us(commit_time) // 1000 AS commit_time,
         row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY commit_time DESC, committed_offset DESC) AS rn
  FROM consumer_commits),
logs AS (
  SELECT DISTINCT topic, "partition", "offset" FROM (
    SELECT topic, "partition", "offset" FROM text_lines WHERE topic = 'text-input'
    UNION ALL SELECT topic, "partition", "offset" FROM device_log WHERE topic = 'device-log'
    UNION ALL SELECT topic, "partition", "offset" FROM device_last_seen WHERE topic = 'device-last-seen'))
SELECT l.group_id, l.topic, l."partition", l.resume_offset, l.commit_time,
       (SELECT count(*) FROM logs m WHERE m.topic = l.topic AND m."partition" = l."partition" AND m."offset" >= l.resume_offset) AS pending
FROM latest l WHERE l.rn = 1
