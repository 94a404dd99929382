SELECT feed_id, purchase_line_id,
       CASE WHEN held.cost IS NULL THEN 'new'
            WHEN (sent.purchase_header_id, sent.item_id, sent.quantity, sent.cost)
               = (held.purchase_header_id, held.item_id, held.quantity, held.cost) THEN 'identical'
            ELSE 'changed' END AS status,
       sent.quantity::DECIMAL(30,2) * sent.cost - held.quantity::DECIMAL(30,2) * held.cost
           AS value_difference
FROM conformed sent LEFT JOIN purchase_line held USING (purchase_line_id)
WHERE feed = 'line_feed' AND well_formed
