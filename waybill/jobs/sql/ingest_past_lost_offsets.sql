WITH present AS (
    SELECT *, lag(kafka_offset) OVER (PARTITION BY topic, partition_id ORDER BY kafka_offset) AS below
    FROM (SELECT DISTINCT topic, partition_id, kafka_offset FROM broker_records)
)
SELECT topic, partition_id, greatest(below + 1, next_offset) AS first_lost,
    kafka_offset - 1 AS last_lost, kafka_offset - first_lost AS lost_offsets,
    CASE WHEN below IS NULL THEN 'expired' ELSE 'hole' END AS kind
FROM present
LEFT JOIN ({{jobs/committed_positions}}) USING (topic, partition_id)
WHERE first_lost < kafka_offset
