WITH late AS (
    SELECT topic, partition_id, epoch_us(max(kafka_timestamp) OVER (
        PARTITION BY topic, partition_id ORDER BY kafka_offset
    )) - epoch_us(kafka_timestamp) AS micros
    FROM (SELECT DISTINCT * FROM broker_records)
)
SELECT topic, partition_id, count(*) AS records, count(*) FILTER (micros > 0) AS late_records,
    count(*) FILTER (micros > 60e6) AS over_minute, count(*) FILTER (micros > 3600e6) AS over_hour,
    count(*) FILTER (micros > 86400e6) AS over_day, max(micros) // 1000 AS max_late_ms
FROM late
GROUP BY ALL
