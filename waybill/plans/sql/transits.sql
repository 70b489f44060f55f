-- Each dispatched shipment with the first delivery, and the first end, after its dispatch.
WITH steps AS ({{plans/timelines}}), dispatches AS (
    SELECT tracking_id, min(step) AS step, min(kafka_timestamp) AS shipped_at
    FROM steps
    WHERE shipment_status = 'Shipped'
    GROUP BY tracking_id
)
SELECT d.tracking_id, shipped_at, arg_min(s.shipment_status, s.step) AS end_status,
    unnest(arg_min({
        carrier: s.carrier, destination_code: s.destination_code,
        hours: (epoch_us(s.kafka_timestamp) - epoch_us(shipped_at)) / 3600e6
    }, s.step) FILTER (s.shipment_status = 'Delivered'))
FROM dispatches d
LEFT JOIN steps s ON s.tracking_id = d.tracking_id AND s.step > d.step
    AND s.shipment_status IN ('Delivered', 'Returned_to_sender')
GROUP BY d.tracking_id, shipped_at
