-- The backlog at each commit, stated directly by pairing commits with messages. For checking on small data (DuckDB).
WITH saved AS (
    SELECT consumer_group, topic_partition, committed_at, max(next_offset) AS next_offset
    FROM offset_commits
    GROUP BY ALL
)
SELECT saved.*, count(waiting.message_id) AS backlog, min(waiting.arrived_at) AS oldest_waiting
FROM saved
LEFT JOIN raw_events AS waiting
    ON waiting.topic_partition = saved.topic_partition
    AND waiting.topic_offset >= saved.next_offset
    AND waiting.arrived_at <= saved.committed_at
GROUP BY ALL
