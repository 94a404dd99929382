SELECT feed, feed_id, purchase_line_id, purchase_header_id, unit_id, business_date, item_id,
       quantity, cost, well_formed
FROM conformed
