WITH headed AS (
    SELECT topic, partition_id, kafka_offset,
        min(kafka_offset) FILTER (kafka_timestamp >= TIMESTAMPTZ '2025-04-14 00:00:00+00')
            OVER (PARTITION BY topic, partition_id) AS head
    FROM broker_records
), runs AS (
    SELECT 'earliest' AS starting_position, *, true AS lands FROM headed
    UNION ALL
    SELECT 'latest', *, coalesce(kafka_offset >= head, false) FROM headed
)
SELECT starting_position, topic, partition_id,
    count(*) FILTER (lands) AS landed_lines, count(*) FILTER (NOT lands) AS skipped_lines,
    min(kafka_offset) FILTER (lands) AS first_offset
FROM runs
GROUP BY ALL
