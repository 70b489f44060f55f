WITH lines AS (
    SELECT *, verdict = 'malformed' OR starts_with(verdict, 'bad_') AS rejected
    FROM landing_commits LEFT JOIN ({{jobs/validate_landing_lines}}) USING (file_name)
), batches AS (
    SELECT batch_id, count(*) FILTER (verdict = 'accepted') AS accepted,
        first(file_name ORDER BY file_name, line_no) FILTER (rejected) AS bad_file,
        first(line_no ORDER BY file_name, line_no) FILTER (rejected) AS bad_line
    FROM lines
    GROUP BY batch_id
), arrivals AS (
    SELECT batch_id, count(*) AS new_rows
    FROM (
        SELECT min(batch_id) AS batch_id
        FROM lines JOIN batches USING (batch_id)
        WHERE verdict = 'accepted' AND bad_file IS NULL
        GROUP BY topic, "partition", "offset"
    )
    GROUP BY batch_id
)
SELECT batch_id,
    CASE WHEN bad_file IS NOT NULL THEN 'aborted' WHEN accepted = 0 THEN 'empty' ELSE 'loaded' END
        AS outcome,
    CASE WHEN bad_file IS NULL THEN accepted ELSE 0 END AS records, bad_file, bad_line,
    (sum(coalesce(new_rows, 0)) OVER (ORDER BY batch_id))::BIGINT AS target_rows
FROM batches LEFT JOIN arrivals USING (batch_id)
