-- The event table after a replay from the offsets of 3 April, apart from the two processing times.
WITH rewound AS (
    SELECT topic, partition_id, arg_max(end_offset, batch_id) AS start
    FROM checkpoint_offsets
    WHERE is_committed AND batch_time < TIMESTAMPTZ '2025-04-03 00:00:00+00'
    GROUP BY ALL
), ends AS (
    SELECT topic, partition_id, max(kafka_offset) + 1 AS log_end FROM broker_records GROUP BY ALL
), incoming AS (
    SELECT e.*
    FROM ({{jobs/broker_events}}) e
    JOIN ends USING (topic, partition_id)
    LEFT JOIN rewound USING (topic, partition_id)
    WHERE start IS NULL OR start > log_end OR kafka_offset >= start
)
SELECT * FROM incoming
UNION ALL
SELECT * EXCLUDE (ingested_at, loaded_at)
FROM shipment_events ANTI JOIN incoming USING (topic, partition_id, kafka_offset)
