-- The landing lines that can be loaded.
SELECT file_name, line_no, topic, "partition" AS partition_id, "offset" AS kafka_offset,
    kafka_timestamp, ingested_at, message_key, message_value AS payload, message_size_bytes
FROM ({{jobs/validate_landing_lines}})
WHERE verdict = 'accepted'
