SELECT topic, partition_id, lag(kafka_offset) OVER log + 1 AS first_missing,
    kafka_offset - 1 AS last_missing, kafka_offset - first_missing AS missing_offsets,
    lag(kafka_timestamp) OVER log AS sent_before, kafka_timestamp AS sent_after
FROM shipment_events
WINDOW log AS (PARTITION BY topic, partition_id ORDER BY kafka_offset)
QUALIFY missing_offsets > 0
