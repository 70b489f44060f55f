-- What landing the broker records writes, apart from the processing time.
SELECT topic, partition_id AS "partition", kafka_offset AS "offset",
    date_trunc('millisecond', kafka_timestamp) AS kafka_timestamp,
    key_text AS message_key, payload AS message_value,
    length(payload)::INT AS message_size_bytes
FROM ({{functions/decoded_records}})
