SELECT unit_id, item_id, fifo
FROM cost_worklist
LEFT JOIN (
    SELECT unit_id, item_id, CASE WHEN method IS NULL THEN price ELSE fifo END AS fifo
    FROM stocktake FULL JOIN price_before_stocktake USING (unit_id, item_id)
) USING (item_id)
