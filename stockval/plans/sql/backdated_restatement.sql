SELECT unit_id, count_date, item_id, fifo AS old_fifo, new_fifo
FROM valued
JOIN (
    WITH purchase AS (FROM loaded_line JOIN loaded_header USING (purchase_header_id)),
    $valuation
    SELECT unit_id, count_date, item_id, fifo AS new_fifo FROM valued
) USING (unit_id, count_date, item_id)
WHERE fifo IS DISTINCT FROM new_fifo
