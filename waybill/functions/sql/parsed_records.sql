-- Each broker record once, with its business fields and the number of times it was delivered.
WITH records AS (
    SELECT *, count(*) AS deliveries FROM ({{functions/decoded_records}}) GROUP BY ALL
)
SELECT * FROM ({{functions/business_fields records}})
