-- The event table after a full load, apart from the time of the load.
WITH incoming AS ({{jobs/landed_events}})
SELECT * FROM incoming
UNION ALL
SELECT * EXCLUDE (loaded_at)
FROM shipment_events ANTI JOIN incoming USING (topic, partition_id, kafka_offset)
