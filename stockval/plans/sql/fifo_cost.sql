SELECT item_id, CASE WHEN s.method IS NULL THEN p.price ELSE s.fifo END AS fifo
FROM cost_worklist
LEFT JOIN (FROM stocktake WHERE unit_id = 1) s USING (item_id)
LEFT JOIN (FROM price_before_stocktake WHERE unit_id = 1) p USING (item_id)
