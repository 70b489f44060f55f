SELECT topic, "partition" AS partition_id, count(*) AS landed_lines,
    count(DISTINCT "offset") AS distinct_offsets,
    min("offset") AS first_offset, max("offset") AS last_offset,
    count(*) - count(message_value) AS null_payloads,
    coalesce(sum(message_size_bytes), 0)::BIGINT AS payload_chars
FROM ({{jobs/envelopes}})
GROUP BY ALL
