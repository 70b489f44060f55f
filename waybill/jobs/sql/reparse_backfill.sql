WITH stored AS (
    SELECT topic, partition_id, kafka_offset, raw_message AS payload,
        [tracking_id, event_message, carrier, item_list, destination_code, shipment_status] AS was
    FROM shipment_events
), compared AS (
    SELECT topic, partition_id, kafka_offset,
        tracking_id, event_message, carrier, item_list, destination_code, shipment_status,
        list_filter(
            ['tracking_id', 'event_message', 'carrier', 'item_list', 'destination_code', 'shipment_status'],
            lambda name, i: was[i] IS DISTINCT FROM
                [tracking_id, event_message, carrier, item_list, destination_code, shipment_status][i]
        ) AS changed_columns
    FROM ({{functions/business_fields stored}})
)
SELECT * FROM compared WHERE len(changed_columns) > 0
