SELECT regexp_replace(regexp_replace(regexp_replace(
        raw_message, '[A-Za-z]+', 'a', 'g'), '[0-9]+', '9', 'g'), '[^\x20-\x7E]+', '|', 'g'
    ) AS shape,
    count(*) AS events, count(DISTINCT topic) AS topics, count(*) / sum(count(*)) OVER () AS share,
    min(raw_message) AS example
FROM shipment_events
WHERE coalesce(tracking_id, event_message, carrier, item_list, destination_code, shipment_status)
    IS NULL
GROUP BY shape
