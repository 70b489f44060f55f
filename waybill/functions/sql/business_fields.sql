-- The rows of a source that has a text column "payload", with the six business fields and the raw
-- span of the items. A lazy prefix group stands in for the position of a match.
WITH printable AS (
    SELECT *, regexp_replace(payload, '[^\x20-\x7E]', '|', 'g') AS p FROM {{source}}
), landmarks AS (
    SELECT *,
        nullif(regexp_extract(p, 'TR[A-Z]{2,3}[0-9]+'), '') AS tracking_id,
        nullif(regexp_extract(p, '\b(USPS|DHL|COR|EXPRESS_POST)\b'), '') AS carrier,
        nullif(regexp_extract(p, '(Delivered|En Route|Shipped|Returned_to_sender) *$', 1), '')
            AS shipment_status,
        nullif(regexp_extract(
            p, '([A-Z]{2,3})[$| ]*(Delivered|En Route|Shipped|Returned_to_sender) *$', 1
        ), '') AS destination_code,
        length(regexp_extract(p, '^.*?TR[A-Z]{2,3}[0-9]+')) AS through_id,
        length(regexp_extract(p, '^(.*?)\b(USPS|DHL|COR|EXPRESS_POST)\b', 1)) AS before_carrier
    FROM printable
), spans AS (
    SELECT * EXCLUDE (p, through_id, before_carrier),
        CASE WHEN tracking_id IS NOT NULL AND carrier IS NOT NULL
            THEN substr(left(p, before_carrier), through_id + 1)
        END AS message_span,
        substr(CASE
            WHEN destination_code IS NULL THEN left(rtrim(p, ' '), -length(shipment_status))
            WHEN shipment_status = 'Delivered'
                THEN regexp_extract(p, '^(.*?)[A-Z]{2,3}[$| ]*Delivered', 1)
            WHEN shipment_status = 'En Route'
                THEN regexp_extract(p, '^(.*?)[A-Z]{2,3}[$| ]*En Route', 1)
            WHEN shipment_status = 'Shipped'
                THEN regexp_extract(p, '^(.*?)[A-Z]{2,3}[$| ]*Shipped', 1)
            ELSE regexp_extract(p, '^(.*?)[A-Z]{2,3}[$| ]*Returned_to_sender', 1)
        END, before_carrier + length(carrier) + 1) AS item_span
    FROM landmarks
), cleaned AS (
    SELECT * EXCLUDE (message_span), list_transform([message_span, item_span], lambda span:
        nullif(regexp_replace(trim(replace(span, '|', ' '), ' *$'), ' +', ' ', 'g'), '')
    ) AS words
    FROM spans
)
SELECT * EXCLUDE (words), words[1] AS event_message,
    regexp_replace(words[2], '^[A-Z]([A-Z][a-z])', '\1') AS item_list
FROM cleaned
