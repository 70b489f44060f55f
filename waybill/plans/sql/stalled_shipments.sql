SELECT tracking_id, shipment_status, carrier, destination_code, last_seen,
    silent_micros / 3600e6 AS silent_hours
FROM (
    SELECT *,
        epoch_us((SELECT max(ingested_at) FROM shipment_events)) - epoch_us(last_seen) AS silent_micros
    FROM ({{plans/shipment_current_state}})
)
WHERE shipment_status IN ('Shipped', 'En Route') AND silent_micros > 72 * 3600e6
