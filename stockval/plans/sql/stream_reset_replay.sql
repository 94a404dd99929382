SELECT 'before' AS phase, unit_id, item_id, base_quantity AS quantity, fifo FROM stocktake
UNION ALL
FROM (
    WITH stock_count AS (
        FROM latest_count
        UNION ALL
        FROM inventory ANTI JOIN latest_count USING (unit_id, business_date, item_id)),
    $valuation
    SELECT 'after', unit_id, item_id, base_quantity, fifo FROM stocktake)
