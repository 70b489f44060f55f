SELECT array_to_string(list_transform(
        [tracking_id, event_message, carrier, item_list, destination_code, shipment_status],
        lambda field: (field IS NOT NULL)::INT
    ), '') AS pattern,
    row_number() OVER (
        PARTITION BY pattern
        ORDER BY sha256(topic || ':' || partition_id || ':' || kafka_offset),
            topic, partition_id, kafka_offset
    )::INT AS draw_no,
    topic, partition_id, kafka_offset, raw_message
FROM shipment_events
QUALIFY draw_no <= 25
