WITH heard AS (
    SELECT tracking_id, kafka_timestamp AS silent_since, shipment_status,
        kafka_timestamp + to_hours(48) AS due_at,
        lead(kafka_timestamp) OVER (
            PARTITION BY tracking_id ORDER BY kafka_timestamp, topic, partition_id, kafka_offset
        ) AS resumed_at
    FROM ({{functions/parsed_records}})
    WHERE tracking_id IS NOT NULL AND shipment_status IS NOT NULL
)
SELECT * FROM heard
WHERE shipment_status IN ('Shipped', 'En Route')
  AND due_at < coalesce(resumed_at, (SELECT max(kafka_timestamp) FROM broker_records))
