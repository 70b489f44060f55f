-- Where a reader goes on in each partition; null if it never committed there.
SELECT topic, partition_id, arg_max(end_offset, batch_id) FILTER (is_committed) AS next_offset
FROM checkpoint_offsets
GROUP BY ALL
