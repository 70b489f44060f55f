SELECT topic, partition_id, kafka_offset,
    tracking_id, event_message, carrier, item_list, destination_code, shipment_status
FROM ({{functions/parsed_records}})
WHERE payload IS NOT NULL
