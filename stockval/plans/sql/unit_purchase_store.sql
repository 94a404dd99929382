WITH purchase AS (FROM loaded_line JOIN loaded_header USING (purchase_header_id)),
$valuation
SELECT 'purchase' AS record_type, unit_id, business_date, item_id, purchase_header_id,
       purchase_line_id, quantity, cost
FROM purchase
UNION ALL BY NAME
SELECT 'value' AS record_type, unit_id, DATE '2023-12-08' AS business_date, item_id,
       CASE WHEN s.method IS NULL THEN p.price ELSE s.fifo END AS fifo
FROM (SELECT unnest([1, 5])::BIGINT AS unit_id, item_id FROM cost_worklist)
LEFT JOIN stocktake s USING (unit_id, item_id)
LEFT JOIN price_before_stocktake p USING (unit_id, item_id)
