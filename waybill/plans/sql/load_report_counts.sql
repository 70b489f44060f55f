WITH lines AS (
    SELECT * FROM ({{jobs/validate_landing_lines}}) WHERE verdict <> 'skipped_file'
), landed AS (
    SELECT topic, "partition", "offset" FROM lines WHERE verdict = 'accepted'
), stored AS (
    SELECT topic, partition_id, kafka_offset FROM shipment_events
)
SELECT count(DISTINCT file_name) AS files_read, count(*) AS lines_read,
    count(*) FILTER (verdict = 'blank') AS blank_lines,
    count(*) FILTER (verdict NOT IN ('blank', 'accepted')) AS rejected_lines,
    count(*) FILTER (verdict = 'accepted') AS records,
    (SELECT count(*) FROM (FROM landed EXCEPT FROM stored)) AS inserted,
    (SELECT count(*) FROM (FROM landed INTERSECT FROM stored)) AS updated,
    (SELECT count(*) FROM (FROM stored EXCEPT FROM landed)) AS untouched,
    (SELECT count(*) FROM (FROM stored UNION FROM landed)) AS target_rows
FROM lines
