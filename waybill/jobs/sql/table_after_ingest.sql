-- The event table after draining and loading the broker, apart from the two processing times.
WITH incoming AS ({{jobs/broker_events}})
SELECT * FROM incoming
UNION ALL
SELECT * EXCLUDE (ingested_at, loaded_at)
FROM shipment_events ANTI JOIN incoming USING (topic, partition_id, kafka_offset)
