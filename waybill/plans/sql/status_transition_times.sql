WITH moves AS (
    SELECT carrier, lag(shipment_status) OVER shipment AS from_status, shipment_status AS to_status,
        (epoch_us(kafka_timestamp) - epoch_us(lag(kafka_timestamp) OVER shipment)) / 3600e6 AS hours
    FROM ({{plans/timelines}})
    WHERE shipment_status IS NOT NULL
    WINDOW shipment AS (PARTITION BY tracking_id ORDER BY step)
)
SELECT carrier, from_status, to_status, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY carrier, from_status) AS share,
    avg(hours) AS mean_hours, max(hours) AS max_hours
FROM moves
WHERE from_status IS NOT NULL
GROUP BY carrier, from_status, to_status
