WITH purchase AS (FROM loaded_line JOIN loaded_header USING (purchase_header_id)),
stock_count AS (FROM loaded_count),
$valuation
SELECT unit_id, count_date, item_id, base_quantity AS quantity, fifo
FROM valued SEMI JOIN merged_worklist USING (item_id)
