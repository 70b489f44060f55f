SELECT timezone('UTC', date_trunc('hour', timezone('UTC', kafka_timestamp))) AS hour_start,
    carrier, shipment_status, count(*) AS events, count(tracking_id) AS tracked_events
FROM ({{functions/parsed_records}})
WHERE payload IS NOT NULL
GROUP BY ALL
