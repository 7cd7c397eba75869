-- What the landing table must hold per day and partition, taken from the topic itself. For checking (DuckDB).
SELECT
    CAST(make_timestamp(epoch_us(arrived_at)) AS DATE) AS arrival_day,
    topic_partition,
    count(*) AS messages,
    count(*) - count(payload) AS null_payloads,
    CAST(coalesce(sum(strlen(payload)), 0) AS BIGINT) AS payload_bytes,
    min(topic_offset) AS first_offset,
    max(topic_offset) AS last_offset
FROM raw_events
GROUP BY ALL
