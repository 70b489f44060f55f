WITH RECURSIVE taken AS (
    SELECT tracking_id, lag(destination_code) OVER shipment AS from_code, destination_code AS to_code,
        (epoch_us(kafka_timestamp) - epoch_us(lag(kafka_timestamp) OVER shipment)) // 1000000 AS took
    FROM ({{plans/timelines}})
    WHERE destination_code IS NOT NULL
    WINDOW shipment AS (PARTITION BY tracking_id ORDER BY step)
), connections AS MATERIALIZED (
    SELECT from_code, to_code, list(took ORDER BY took)[(count(*) + 1) // 2] AS took
    FROM (
        SELECT tracking_id, from_code, to_code, min(took) AS took
        FROM taken
        WHERE from_code <> to_code
        GROUP BY ALL
    )
    GROUP BY from_code, to_code
    HAVING count(*) >= 3
), routes(from_code, to_code, travel_seconds, legs) USING KEY (from_code, to_code) AS (
    SELECT from_code, to_code, took, 1 FROM connections
    UNION ALL
    SELECT r.from_code, c.to_code, min(r.travel_seconds + c.took), min(r.legs) + 1
    FROM routes r
    JOIN connections c ON c.from_code = r.to_code AND c.to_code <> r.from_code
    LEFT JOIN recurring.routes best ON best.from_code = r.from_code AND best.to_code = c.to_code
    WHERE best.travel_seconds IS NULL OR r.travel_seconds + c.took < best.travel_seconds
    GROUP BY r.from_code, c.to_code
)
SELECT * FROM routes
