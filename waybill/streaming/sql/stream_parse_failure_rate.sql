WITH placed AS (
    SELECT topic, tracking_id || carrier || shipment_status IS NULL AS fails,
        date_trunc('hour', timezone('UTC', kafka_timestamp)) - to_hours(unnest(range(6))) AS start
    FROM ({{functions/parsed_records}})
)
SELECT topic, timezone('UTC', start) AS window_start,
    count(*) AS records, count(*) FILTER (fails) AS failed, failed / records AS failure_rate,
    records >= 20 AND 4 * failed > records AS alert
FROM placed
GROUP BY topic, start
