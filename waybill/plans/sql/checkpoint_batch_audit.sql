WITH planned AS (
    SELECT *, lag(end_offset) OVER (PARTITION BY topic, partition_id ORDER BY batch_id) AS start_offset
    FROM checkpoint_offsets
), landed AS (
    SELECT batch_id, topic, partition_id, kafka_offset
    FROM ({{jobs/accepted_lines}}) JOIN landing_commits USING (file_name)
), placed AS (
    SELECT *, CASE WHEN kafka_offset < end_offset AND coalesce(kafka_offset >= start_offset, true)
        THEN kafka_offset END AS inside
    FROM planned FULL JOIN landed USING (batch_id, topic, partition_id)
)
SELECT batch_id, topic, partition_id, start_offset, end_offset, is_committed,
    count(DISTINCT inside) AS landed_records,
    count(inside) - landed_records AS repeated_lines,
    count(kafka_offset) - count(inside) AS outside_lines,
    greatest(end_offset, start_offset) - start_offset - landed_records AS missing_offsets
FROM placed
GROUP BY batch_id, topic, partition_id, start_offset, end_offset, is_committed
