SELECT field, field_value, count(*) AS events,
    (sum(count(*)) OVER (PARTITION BY field))::BIGINT AS total
FROM shipment_events
    UNPIVOT (field_value FOR field IN (tracking_id, destination_code, event_message, item_list))
GROUP BY field, field_value
QUALIFY 100 * events >= total
