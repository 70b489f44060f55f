-- The event rows of the broker records, apart from the two processing times.
SELECT topic, partition_id, kafka_offset, date_trunc('millisecond', kafka_timestamp) AS kafka_timestamp,
    tracking_id, event_message, carrier, item_list, destination_code, shipment_status,
    replace(payload, chr(0), '') AS raw_message, length(payload)::INT AS message_size_bytes
FROM ({{functions/parsed_records}})
WHERE payload IS NOT NULL
