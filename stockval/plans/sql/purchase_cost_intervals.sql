SELECT unit_id, item_id, min(business_date) + 1 AS valid_from,
       lead(min(business_date)) OVER (PARTITION BY unit_id, item_id ORDER BY min(business_date))
           AS valid_to,
       cost
FROM (
    SELECT *, row_number() OVER (PARTITION BY unit_id, item_id ORDER BY business_date)
            - row_number() OVER (PARTITION BY unit_id, item_id, cost ORDER BY business_date) AS run
    FROM day_price)
GROUP BY unit_id, item_id, cost, run
