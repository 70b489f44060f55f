SELECT grouping(event_day, carrier, shipment_status)::INT AS level,
    event_day, carrier, shipment_status, count(*) AS events,
    count(DISTINCT tracking_id) AS shipments,
    coalesce(sum(message_size_bytes), 0)::BIGINT AS total_size
FROM (SELECT *, timezone('UTC', kafka_timestamp)::DATE AS event_day FROM shipment_events)
GROUP BY CUBE (event_day, carrier, shipment_status)
HAVING count(*) > 0
