SELECT topic, timezone('UTC', ingested_at)::DATE AS ingest_day, count(*) AS events,
    count(tracking_id) AS with_tracking_id, count(event_message) AS with_message,
    count(carrier) AS with_carrier, count(item_list) AS with_items,
    count(destination_code) AS with_destination, count(shipment_status) AS with_status,
    count(*) FILTER (fields = 6) AS complete, count(*) FILTER (fields = 0) AS unparsed,
    complete / events AS complete_share
FROM (
    SELECT *, list_count(
        [tracking_id, event_message, carrier, item_list, destination_code, shipment_status]
    ) AS fields
    FROM shipment_events
)
GROUP BY topic, ingest_day
