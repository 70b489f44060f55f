WITH documents AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN line_text END AS doc FROM landing_lines
), fields AS (
    SELECT *,
        list_transform(['topic', 'message_key', 'message_value'], lambda name:
            CASE WHEN json_type(doc, name) = 'VARCHAR' THEN json_extract_string(doc, name) END
        ) AS texts,
        list_transform(['partition', 'offset', 'message_size_bytes'], lambda name:
            CASE WHEN json_type(doc, name) IN ('BIGINT', 'UBIGINT')
                THEN try_cast(json_extract_string(doc, name) AS BIGINT) END
        ) AS numbers,
        list_transform(['kafka_timestamp', 'ingested_at'], lambda name:
            CASE WHEN regexp_full_match(json_extract_string(doc, name), '[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)')
                THEN try_cast(json_extract_string(doc, name) AS TIMESTAMPTZ) END
        ) AS times
    FROM documents
), judged AS (
    SELECT *, CASE
        WHEN NOT (file_name LIKE 'part-%.json') OR contains(file_name, '/') THEN 'skipped_file'
        WHEN regexp_full_match(line_text, '[[:space:]]*') THEN 'blank'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN texts[1] IS NULL THEN 'bad_topic'
        WHEN numbers[1] IS NULL THEN 'bad_partition'
        WHEN numbers[2] IS NULL THEN 'bad_offset'
        WHEN times[1] IS NULL THEN 'bad_kafka_timestamp'
        WHEN times[2] IS NULL THEN 'bad_ingested_at'
        WHEN texts[3] IS NULL THEN 'bad_message_value'
        ELSE 'accepted'
    END AS verdict
    FROM fields
)
SELECT file_name, line_no, verdict, unnest(CASE WHEN verdict = 'accepted' THEN {
    topic: texts[1], "partition": numbers[1], "offset": numbers[2],
    kafka_timestamp: times[1], ingested_at: times[2],
    message_key: texts[2], message_value: texts[3], message_size_bytes: try_cast(numbers[3] AS INT)
} END)
FROM judged
