WITH RECURSIVE mentions AS (
    SELECT tracking_id, unnest(regexp_extract_all(event_message, 'TR[A-Z]{2,3}[0-9]+')) AS other
    FROM shipment_events
), links AS (
    SELECT * FROM (FROM mentions UNION SELECT other, tracking_id FROM mentions)
    WHERE tracking_id <> other
), reached(tracking_id, origin) AS (
    SELECT tracking_id, tracking_id FROM links
    UNION
    SELECT other, origin FROM reached JOIN links USING (tracking_id) WHERE origin < other
)
SELECT tracking_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, neighbours
FROM (SELECT tracking_id, min(origin) AS group_id FROM reached GROUP BY tracking_id)
JOIN (SELECT tracking_id, count(*) AS neighbours FROM links GROUP BY tracking_id) USING (tracking_id)
