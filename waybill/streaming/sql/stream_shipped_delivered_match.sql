WITH scans AS (
    SELECT * FROM ({{functions/parsed_records}}) WHERE tracking_id IS NOT NULL
), dispatches AS (
    SELECT tracking_id, carrier, kafka_timestamp AS shipped_at
    FROM scans
    WHERE shipment_status = 'Shipped'
    QUALIFY row_number() OVER (
        PARTITION BY tracking_id ORDER BY kafka_timestamp, topic, partition_id, kafka_offset
    ) = 1
)
SELECT d.tracking_id, d.carrier, shipped_at, min(s.kafka_timestamp) AS delivered_at,
    (epoch_us(delivered_at) - epoch_us(shipped_at)) / 3600e6 AS transit_hours
FROM dispatches d
LEFT JOIN scans s ON s.tracking_id = d.tracking_id AND s.shipment_status = 'Delivered'
    AND s.kafka_timestamp BETWEEN shipped_at AND shipped_at + to_hours(14 * 24)
GROUP BY d.tracking_id, d.carrier, shipped_at
