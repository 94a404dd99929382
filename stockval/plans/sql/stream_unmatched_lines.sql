SELECT feed_id, batch_id, purchase_header_id
FROM conformed l
WHERE feed = 'line_feed' AND purchase_header_id IS NOT NULL
  AND NOT EXISTS (FROM conformed h
                  WHERE h.feed = 'header_feed' AND h.purchase_header_id = l.purchase_header_id
                    AND abs(epoch_us(h.received_at) - epoch_us(l.received_at)) <= 86400000000)
