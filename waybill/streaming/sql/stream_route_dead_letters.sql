SELECT CASE
        WHEN payload IS NULL THEN 'no_payload'
        WHEN coalesce(tracking_id, event_message, carrier, item_list, destination_code, shipment_status)
            IS NULL THEN 'unparsed'
        WHEN tracking_id || carrier || shipment_status IS NOT NULL THEN 'usable'
        ELSE 'incomplete'
    END AS route,
    topic, partition_id, sum(deliveries)::BIGINT AS routed_rows, count(*) AS records,
    coalesce(sum(deliveries * octet_length(message_value)), 0)::BIGINT AS payload_bytes
FROM ({{functions/parsed_records}})
GROUP BY ALL
