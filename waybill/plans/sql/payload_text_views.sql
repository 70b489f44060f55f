SELECT DISTINCT topic, partition_id, kafka_offset,
    regexp_replace(payload, '[^\x20-\x7E]', '|', 'g') AS printable,
    replace(payload, chr(0), '') AS raw_message,
    length(payload)::INT AS size_chars, octet_length(message_value)::INT AS size_bytes,
    (length(payload) - length(raw_message))::INT AS nul_count,
    encode(payload) = message_value AS valid_utf8
FROM ({{functions/decoded_records}})
WHERE payload IS NOT NULL
