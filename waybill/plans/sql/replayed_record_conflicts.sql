WITH lines AS (
    SELECT *, first_value(payload) OVER by_file_order AS winner,
        max(ingested_at) OVER (PARTITION BY topic, partition_id, kafka_offset) AS newest
    FROM ({{jobs/accepted_lines}})
    WINDOW by_file_order AS (
        PARTITION BY topic, partition_id, kafka_offset ORDER BY file_name DESC, line_no DESC
    )
)
SELECT topic, partition_id, kafka_offset, count(*) AS copies, count(DISTINCT file_name) AS files,
    count(DISTINCT payload) AS payload_versions,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
    max(file_name) AS winning_file,
    NOT bool_or(ingested_at = newest AND payload = winner) AS stale_winner
FROM lines
GROUP BY ALL
HAVING count(*) > 1
