WITH subscriptions (reader, topic) AS (
    VALUES (1, 'parcel_scans'), (1, 'kiosk_scans'), (2, 'freight_scans'), (2, 'kiosk_scans')
), landed AS (
    SELECT reader, topic, partition_id, count(*) AS landed_lines,
        min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
        count(DISTINCT kafka_offset) FILTER (message_value IS NOT NULL) AS records,
        reader = min(reader) OVER (PARTITION BY topic) AS is_first
    FROM broker_records JOIN subscriptions USING (topic)
    GROUP BY reader, topic, partition_id
)
SELECT reader, topic, partition_id, landed_lines, first_offset, last_offset,
    if(is_first, records, 0) AS inserted, if(is_first, 0, records) AS updated, records AS table_rows
FROM landed
