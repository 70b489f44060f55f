-- The events of each shipment, numbered as steps in the order in which they were sent.
SELECT *, row_number() OVER (
    PARTITION BY tracking_id ORDER BY kafka_timestamp, topic, partition_id, kafka_offset
) AS step
FROM shipment_events
WHERE tracking_id IS NOT NULL AND kafka_timestamp IS NOT NULL
