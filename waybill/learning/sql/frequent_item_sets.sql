-- Sets grow by one greater item at a time, each remembering the baskets that hold it.
WITH RECURSIVE contents AS MATERIALIZED (
    SELECT DISTINCT tracking_id, item
    FROM ({{jobs/shipment_items_child_table}})
    JOIN broker_records USING (topic, partition_id, kafka_offset)
    WHERE tracking_id IS NOT NULL
    QUALIFY rank() OVER (
        PARTITION BY tracking_id ORDER BY kafka_timestamp, topic, partition_id, kafka_offset
    ) = 1
), sizes AS (
    SELECT count(DISTINCT tracking_id) AS total, greatest(5, (total + 499) // 500) AS needed
    FROM contents
), held(item_set, tracking_id) AS (
    SELECT [item], tracking_id FROM contents
    UNION ALL
    SELECT list_append(item_set, item) AS grown, tracking_id
    FROM held JOIN contents USING (tracking_id)
    WHERE item > item_set[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= (SELECT needed FROM sizes)
)
SELECT item_set, count(*) AS baskets, count(*) / (SELECT total FROM sizes) AS support
FROM held
WHERE len(item_set) > 1
GROUP BY item_set
