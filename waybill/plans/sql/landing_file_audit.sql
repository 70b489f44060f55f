WITH files AS (
    SELECT file_name, batch_id, count(line_no) AS line_count,
        coalesce(sum(strlen(line_text) + 1), 0)::BIGINT AS found_bytes, size_bytes AS committed_bytes
    FROM landing_lines FULL JOIN landing_commits USING (file_name)
    GROUP BY ALL
)
SELECT file_name, CASE
        WHEN NOT (file_name LIKE 'part-%.json') OR contains(file_name, '/') THEN 'stray'
        WHEN batch_id IS NULL THEN 'orphan'
        WHEN line_count = 0 AND committed_bytes = 0 THEN 'empty'
        WHEN line_count = 0 THEN 'missing'
        WHEN found_bytes <> committed_bytes THEN 'damaged'
        ELSE 'sound'
    END AS state,
    batch_id, line_count, found_bytes, committed_bytes
FROM files
