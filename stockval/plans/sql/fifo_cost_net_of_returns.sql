WITH netted AS (
    WITH purchase AS (
        WITH purchase AS (
            FROM purchase_line JOIN purchase_header USING (purchase_header_id)
            WHERE business_date < DATE '2023-12-08'
        ),
        $returns
        SELECT * REPLACE (net_quantity AS quantity) FROM net_receipt WHERE net_quantity > 0
    ),
    $valuation
    SELECT unit_id, item_id, base_quantity AS quantity, method, fifo AS net_fifo FROM stocktake
)
SELECT unit_id, item_id, quantity, method,
       CASE WHEN method = 'last_purchase' THEN price ELSE net_fifo END AS fifo,
       round(quantity * fifo, 2)::DECIMAL(38,2) AS stock_value
FROM netted LEFT JOIN price_before_stocktake USING (unit_id, item_id)
