WITH ids AS (
    SELECT topic, tracking_id,
        CASE WHEN regexp_full_match(key_text, 'TR[A-Z]{2,3}[0-9]+') THEN key_text END AS key_id
    FROM ({{functions/parsed_records}})
    WHERE payload IS NOT NULL
)
SELECT topic, CASE
        WHEN key_id IS NULL AND tracking_id IS NULL THEN 'neither'
        WHEN key_id IS NULL THEN 'payload_only'
        WHEN tracking_id IS NULL THEN 'key_only'
        WHEN tracking_id = key_id THEN 'equal'
        WHEN starts_with(tracking_id, key_id) THEN 'extra_digits'
        ELSE 'different'
    END AS verdict,
    count(*) AS records, count(DISTINCT key_id) AS key_ids
FROM ids
GROUP BY ALL
