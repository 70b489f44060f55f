WITH outcomes AS (
    SELECT topic, tracking_id IS NULL AS null_tracking_id, carrier IS NULL AS null_carrier,
        shipment_status IS NULL AS null_status,
        NOT regexp_full_match(tracking_id, 'TR[A-Z]{2,3}[0-9]+') AS invalid_tracking_id,
        carrier NOT IN ('USPS', 'DHL', 'COR', 'EXPRESS_POST') AS invalid_carrier,
        shipment_status NOT IN ('Delivered', 'En Route', 'Shipped', 'Returned_to_sender')
            AS invalid_status,
        NOT regexp_full_match(destination_code, '[A-Z]{2,3}') AS invalid_destination,
        kafka_timestamp IS NULL OR ingested_at IS NULL AS null_timestamp,
        kafka_timestamp > ingested_at AS sent_after_ingest
    FROM shipment_events
)
SELECT topic, check_name, count(*) AS checked_rows, count(*) FILTER (fails) AS failed_rows,
    failed_rows / checked_rows AS failed_share
FROM outcomes UNPIVOT INCLUDE NULLS (fails FOR check_name IN (COLUMNS(* EXCLUDE (topic))))
GROUP BY topic, check_name
