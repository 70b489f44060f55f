WITH counts AS (
    SELECT topic, date_trunc('hour', timezone('UTC', ingested_at)) AS start, count(*) AS n
    FROM shipment_events
    WHERE ingested_at IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT topic, unnest(generate_series(min(start) + to_days(7), max(start), to_hours(1))) AS start
    FROM counts
    GROUP BY topic
), compared AS (
    SELECT j.topic, timezone('UTC', j.start) AS hour_start,
        max(coalesce(n, 0)) FILTER (days_back = 0) AS events,
        (median(coalesce(n, 0)) FILTER (days_back > 0))::BIGINT AS baseline
    FROM (SELECT *, unnest(range(8)) AS days_back FROM judged) j
    LEFT JOIN counts c ON c.topic = j.topic AND c.start = j.start - to_days(days_back::INT)
    GROUP BY j.topic, j.start
)
SELECT *, CASE WHEN events + 1 > 4 * (baseline + 1) THEN 'spike'
    WHEN baseline + 1 > 4 * (events + 1) THEN 'drop' END AS kind
FROM compared
WHERE kind IS NOT NULL
