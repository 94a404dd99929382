SELECT feed, column_name,
       CASE WHEN sent IS NULL THEN 'missing'
            WHEN column_name IN ('quantity', 'cost')
             AND regexp_full_match(trim(sent, ' '), '-?[0-9]+([.][0-9]+)?') THEN 'overflow'
            ELSE 'malformed' END AS rule,
       count(*) AS n
FROM (
    SELECT feed,
           unnest(['purchase_line_id', 'purchase_header_id', 'unit_id', 'business_date', 'item_id',
                   'quantity', 'cost']) AS column_name,
           unnest([feed = 'line_feed', feed <> 'count_feed', feed <> 'line_feed', feed <> 'line_feed',
                   feed <> 'header_feed', feed <> 'header_feed', feed <> 'header_feed']) AS applies,
           unnest([d.purchase_line_id, d.purchase_header_id, d.unit_id::VARCHAR, d.business_date,
                   d.item_id::VARCHAR, d.quantity, d.cost]) AS sent,
           unnest([c.purchase_line_id IS NULL, c.purchase_header_id IS NULL, c.unit_id IS NULL,
                   c.business_date IS NULL, c.item_id IS NULL, c.quantity IS NULL,
                   c.cost IS NULL]) AS fails
    FROM delivered d JOIN conformed c USING (feed, feed_id))
WHERE applies AND fails
GROUP BY ALL
