WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY tracking_id ORDER BY step)
        - row_number() OVER (PARTITION BY tracking_id, shipment_status ORDER BY step) AS island
    FROM ({{plans/timelines}})
    WHERE shipment_status IS NOT NULL
), runs AS (
    SELECT tracking_id, shipment_status, min(step) AS first_step,
        min(kafka_timestamp) AS valid_from, count(*) AS events
    FROM islands
    GROUP BY tracking_id, shipment_status, island
)
SELECT tracking_id, row_number() OVER shipment AS version, shipment_status, valid_from,
    lead(valid_from) OVER shipment AS valid_to, valid_to IS NULL AS is_current, events
FROM runs
WINDOW shipment AS (PARTITION BY tracking_id ORDER BY first_step)
