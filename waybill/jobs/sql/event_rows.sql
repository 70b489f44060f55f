-- The event rows of a source of accepted lines, apart from the time of the load.
SELECT topic, partition_id, kafka_offset, kafka_timestamp, ingested_at,
    tracking_id, event_message, carrier, item_list, destination_code, shipment_status,
    replace(payload, chr(0), '') AS raw_message, message_size_bytes
FROM ({{functions/business_fields {{source}}}})
