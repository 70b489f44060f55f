WITH joined AS (
    SELECT *, kafka_offset >= coalesce(next_offset, kafka_offset) AS pending
    FROM (SELECT DISTINCT * FROM broker_records)
    FULL JOIN ({{jobs/committed_positions}}) USING (topic, partition_id)
)
SELECT topic, partition_id, next_offset, min(kafka_offset) AS log_start,
    max(kafka_offset) + 1 AS log_end,
    greatest(log_end - coalesce(next_offset, log_start), 0) AS offset_lag,
    count(*) FILTER (pending) AS pending_records,
    coalesce(sum(octet_length(message_value)) FILTER (pending), 0)::BIGINT AS pending_bytes,
    min(kafka_timestamp) FILTER (pending) AS oldest_pending
FROM joined
GROUP BY topic, partition_id, next_offset
