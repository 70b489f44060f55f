-- arg_max passes over rows whose first argument is null.
SELECT tracking_id, arg_max(shipment_status, step) AS shipment_status,
    arg_max(kafka_timestamp, step) FILTER (shipment_status IS NOT NULL) AS status_at,
    arg_max(carrier, step) AS carrier, arg_max(destination_code, step) AS destination_code,
    arg_max(item_list, step) AS item_list, arg_max(event_message, step) AS event_message,
    min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen, count(*) AS events
FROM ({{plans/timelines}})
GROUP BY tracking_id
