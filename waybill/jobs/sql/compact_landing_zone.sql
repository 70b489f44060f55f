SELECT topic, timezone('UTC', ingested_at)::DATE AS ingest_day, count(*) AS envelopes,
    count(DISTINCT (partition_id, kafka_offset)) AS records,
    sum(length(payload))::BIGINT AS payload_chars,
    min(kafka_timestamp) AS first_sent, max(kafka_timestamp) AS last_sent
FROM (
    SELECT DISTINCT * EXCLUDE (file_name, line_no)
    FROM ({{jobs/accepted_lines}})
    WHERE file_name IN (SELECT file_name FROM landing_commits)
)
GROUP BY ALL
