WITH shipments AS (
    SELECT arg_min(carrier, step) AS carrier, min(day) AS opens,
        min(day) FILTER (shipment_status IN ('Delivered', 'Returned_to_sender')) AS closes
    FROM (SELECT *, timezone('UTC', kafka_timestamp)::DATE AS day FROM ({{plans/timelines}}))
    GROUP BY tracking_id
), changes AS (
    SELECT carrier, opens AS event_day, 1 AS delta FROM shipments
    UNION ALL
    SELECT carrier, closes, -1 FROM shipments WHERE closes IS NOT NULL
)
SELECT carrier, event_day, count(*) FILTER (delta > 0) AS opened, count(*) FILTER (delta < 0) AS closed,
    (sum(sum(delta)) OVER (PARTITION BY carrier ORDER BY event_day))::BIGINT AS open_at_end
FROM changes
GROUP BY carrier, event_day
