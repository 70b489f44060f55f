SELECT topic, partition_id, kafka_offset,
    first_value(partition_id) OVER in_order AS original_partition_id,
    first_value(kafka_offset) OVER in_order AS original_offset,
    count(*) OVER (PARTITION BY topic, kafka_timestamp, raw_message) AS copies
FROM shipment_events
WHERE kafka_timestamp IS NOT NULL
WINDOW in_order AS (
    PARTITION BY topic, kafka_timestamp, raw_message ORDER BY partition_id, kafka_offset
)
QUALIFY row_number() OVER in_order > 1
