SELECT * FROM shipment_events ORDER BY kafka_offset DESC, topic, partition_id LIMIT 20
