SELECT ending, ending IN ('Delivered', 'En Route', 'Shipped', 'Returned_to_sender') AS is_known,
    count(*) AS events, count(DISTINCT tracking_id) AS shipments,
    min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen
FROM (
    SELECT *, trim(regexp_extract_all(raw_message, '[_ ]*[A-Za-z][A-Za-z_ ]*')[-1], ' ') AS ending
    FROM shipment_events
    WHERE tracking_id IS NOT NULL AND shipment_status IS NULL
)
WHERE ending IS NOT NULL
GROUP BY ending
