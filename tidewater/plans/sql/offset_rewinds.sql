-- Commits whose committed offset is below the one committed just before.
WITH c AS (SELECT DISTINCT * FROM consumer_commits),
o AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition" ORDER BY commit_time, committed_offset) AS previous_offset FROM c)
SELECT group_id, topic, "partition", epoch_us(commit_time) // 1000 AS commit_time, committed_offset, previous_offset,
       previous_offset - committed_offset AS rewound
FROM o WHERE committed_offset < previous_offset
