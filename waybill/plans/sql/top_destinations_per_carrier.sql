WITH destinations AS (
    SELECT carrier, date_trunc('week', timezone('UTC', kafka_timestamp))::DATE AS week_start,
        destination_code, count(DISTINCT tracking_id) AS shipments
    FROM ({{plans/timelines}})
    WHERE shipment_status = 'Delivered' AND carrier IS NOT NULL AND destination_code IS NOT NULL
    GROUP BY ALL
)
SELECT carrier, week_start,
    row_number() OVER (PARTITION BY carrier, week_start ORDER BY shipments DESC, destination_code)::INT
        AS place,
    destination_code, shipments,
    shipments / sum(shipments) OVER (PARTITION BY carrier, week_start) AS share
FROM destinations
QUALIFY place <= 10
