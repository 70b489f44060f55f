WITH flags AS (
    SELECT topic, partition_id, kafka_offset, tracking_id,
        min(ending) OVER earlier <> shipment_status OR max(ending) OVER earlier <> shipment_status
            AS after_end,
        ending IS NOT NULL AND count(*) FILTER (shipment_status = 'Shipped') OVER earlier = 0
            AS end_without_start,
        shipment_status = 'Shipped' AND count(*) FILTER (shipment_status = 'En Route') OVER earlier > 0
            AS step_back,
        carrier <> last_value(carrier IGNORE NULLS) OVER earlier AS carrier_change
    FROM (
        SELECT *, CASE WHEN shipment_status IN ('Delivered', 'Returned_to_sender')
            THEN shipment_status END AS ending
        FROM ({{plans/timelines}})
    )
    WINDOW earlier AS (
        PARTITION BY tracking_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT topic, partition_id, kafka_offset, anomaly, tracking_id
FROM flags UNPIVOT (shown FOR anomaly IN (after_end, end_without_start, step_back, carrier_change))
WHERE shown
