SELECT carrier, destination_code, count(*) AS shipments, avg(hours) AS mean_hours,
    list(hours ORDER BY hours)[(count(*) + 1) // 2] AS p50_hours,
    list(hours ORDER BY hours)[(9 * count(*) + 9) // 10] AS p90_hours
FROM ({{plans/transits}})
WHERE hours IS NOT NULL
GROUP BY carrier, destination_code
