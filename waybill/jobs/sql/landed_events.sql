-- What a full load writes: for each record its last line in file order.
WITH winners AS (
    SELECT * FROM ({{jobs/accepted_lines}})
    QUALIFY row_number() OVER (
        PARTITION BY topic, partition_id, kafka_offset ORDER BY file_name DESC, line_no DESC
    ) = 1
)
SELECT * FROM ({{jobs/event_rows winners}})
