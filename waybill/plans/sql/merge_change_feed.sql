WITH sides AS (
    SELECT topic, partition_id, kafka_offset, side, [
        kafka_timestamp::VARCHAR, tracking_id, event_message, carrier, item_list, destination_code,
        shipment_status, raw_message, message_size_bytes::VARCHAR
    ] AS content
    FROM (
        SELECT *, 'new' AS side FROM ({{jobs/landed_events}})
        UNION ALL BY NAME
        SELECT *, 'old' AS side FROM shipment_events
    )
), compared AS (
    SELECT topic, partition_id, kafka_offset, o.content IS NULL AS is_new, [
            'kafka_timestamp', 'tracking_id', 'event_message', 'carrier', 'item_list',
            'destination_code', 'shipment_status', 'raw_message', 'message_size_bytes'
        ] AS names,
        list_filter(names, lambda name, i: NOT is_new AND n.content[i] IS DISTINCT FROM o.content[i])
            AS changed_columns,
        list_filter(names, lambda name, i: n.content[i] IS NULL AND o.content[i] IS NOT NULL)
            AS erased_columns
    FROM (FROM sides WHERE side = 'new') n
    LEFT JOIN (FROM sides WHERE side = 'old') o USING (topic, partition_id, kafka_offset)
)
SELECT topic, partition_id, kafka_offset,
    CASE WHEN is_new THEN 'insert' WHEN changed_columns = [] THEN 'unchanged' ELSE 'update' END
        AS change,
    changed_columns, erased_columns
FROM compared
