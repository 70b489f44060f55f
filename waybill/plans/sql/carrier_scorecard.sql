WITH outcomes AS (
    SELECT arg_min(carrier, step) AS first_carrier, count(DISTINCT carrier) AS carriers,
        date_trunc('week', timezone('UTC', min(kafka_timestamp)))::DATE AS week_start,
        arg_max(shipment_status, step) AS outcome
    FROM ({{plans/timelines}})
    GROUP BY tracking_id
)
SELECT first_carrier AS carrier, week_start, count(*) AS shipments,
    count(*) FILTER (outcome = 'Delivered') AS delivered,
    count(*) FILTER (outcome = 'Returned_to_sender') AS returned,
    shipments - delivered - returned AS still_open, count(*) FILTER (carriers > 1) AS handed_over,
    returned / nullif(delivered + returned, 0) AS return_rate
FROM outcomes
GROUP BY first_carrier, week_start
