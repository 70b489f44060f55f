WITH listed AS (
    SELECT *, list_filter(
        list_transform(string_split(item_span, '|'), lambda piece: regexp_replace(
            regexp_replace(trim(piece, ' *$'), ' +', ' ', 'g'), '^[A-Z]([A-Z][a-z])', '\1'
        )),
        lambda item: item <> ''
    ) AS items
    FROM ({{functions/parsed_records}})
    WHERE item_list IS NOT NULL
)
SELECT topic, partition_id, kafka_offset, generate_subscripts(items, 1)::INT AS item_no,
    tracking_id, unnest(items) AS item
FROM listed
