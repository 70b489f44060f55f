SELECT topic, CASE WHEN message_size_bytes < 1 THEN 0
        ELSE 1::BIGINT << floor(log2(message_size_bytes))::INT END AS size_floor,
    count(*) AS events, sum(message_size_bytes)::BIGINT AS total_size,
    max(message_size_bytes) AS max_size, count(*) - count(tracking_id) AS unparsed,
    total_size / nullif(sum(total_size) OVER (PARTITION BY topic), 0) AS size_share
FROM shipment_events
GROUP BY topic, size_floor
