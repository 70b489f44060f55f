-- The envelopes from the committed positions on.
SELECT e.*
FROM ({{jobs/envelopes}}) e
LEFT JOIN ({{jobs/committed_positions}}) p ON p.topic = e.topic AND p.partition_id = e."partition"
WHERE p.next_offset IS NULL OR e."offset" >= p.next_offset
