WITH winner AS (
    FROM conformed
    WHERE well_formed
    QUALIFY row_number() OVER (PARTITION BY feed, key_text ORDER BY received_at, feed_id) = 1
)
SELECT l.purchase_line_id, purchase_header_id, h.unit_id, h.business_date, l.item_id, l.quantity,
       l.cost
FROM winner l JOIN winner h USING (purchase_header_id)
WHERE l.feed = 'line_feed' AND h.feed = 'header_feed'
