WITH seen AS (
    SELECT *, false AS streamed FROM shipment_events
    UNION ALL BY NAME
    SELECT *, true AS streamed FROM ({{functions/parsed_records}})
)
SELECT tracking_id, shipment_status, carrier, destination_code, kafka_timestamp AS status_at,
    min(kafka_timestamp) OVER shipment AS first_seen, count(*) OVER shipment AS events,
    count(*) FILTER (streamed) OVER shipment AS streamed_events
FROM seen
WHERE tracking_id IS NOT NULL AND shipment_status IS NOT NULL AND kafka_timestamp IS NOT NULL
WINDOW shipment AS (PARTITION BY tracking_id)
QUALIFY row_number() OVER (
    PARTITION BY tracking_id
    ORDER BY kafka_timestamp DESC, topic DESC, partition_id DESC, kafka_offset DESC, streamed DESC
) = 1
