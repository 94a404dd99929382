SELECT item_id, CASE WHEN s.count_date IS NULL THEN p.price ELSE s.fifo END AS fifo
FROM cost_worklist
LEFT JOIN (
    FROM valued_since WHERE unit_id = 1 AND count_date = DATE '2023-12-08' AND NOT inclusive
) s USING (item_id)
LEFT JOIN (FROM price_before_stocktake WHERE unit_id = 1) p USING (item_id)
