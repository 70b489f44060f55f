SELECT topic, partition_id, b.found IS NOT NULL AS on_broker, l.found IS NOT NULL AS landed,
    e.found IS NOT NULL AS loaded, count(*) AS records,
    min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset
FROM (SELECT DISTINCT topic, partition_id, kafka_offset, 1 AS found FROM broker_records) b
FULL JOIN (
    SELECT DISTINCT topic, partition_id, kafka_offset, 1 AS found FROM ({{jobs/accepted_lines}})
) l USING (topic, partition_id, kafka_offset)
FULL JOIN (
    SELECT topic, partition_id, kafka_offset, 1 AS found FROM shipment_events
) e USING (topic, partition_id, kafka_offset)
GROUP BY ALL
