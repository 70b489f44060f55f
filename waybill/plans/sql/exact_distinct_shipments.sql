-- The true numbers that the sketches estimate.
WITH periods AS (
    SELECT carrier, tracking_id, unnest(['day', 'week', 'all']) AS grain,
        unnest([day, date_trunc('week', day)::DATE, NULL]) AS period_start
    FROM (SELECT *, timezone('UTC', kafka_timestamp)::DATE AS day FROM ({{plans/timelines}}))
)
SELECT carrier, grain, period_start, count(*) AS events, count(DISTINCT tracking_id) AS shipments
FROM periods
GROUP BY ALL
