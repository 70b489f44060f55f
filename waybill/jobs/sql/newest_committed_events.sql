-- What incremental loads write: for each record its newest committed line.
WITH winners AS (
    SELECT * FROM ({{jobs/accepted_lines}})
    WHERE file_name IN (SELECT file_name FROM landing_commits)
    QUALIFY row_number() OVER (
        PARTITION BY topic, partition_id, kafka_offset
        ORDER BY ingested_at DESC, kafka_timestamp DESC, payload DESC,
            message_size_bytes DESC NULLS LAST
    ) = 1
)
SELECT * FROM ({{jobs/event_rows winners}})
