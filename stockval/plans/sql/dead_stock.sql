SELECT unit_id, item_id, base_quantity AS quantity, last_purchase_date, stock_value
FROM stocktake
LEFT JOIN (
    SELECT unit_id, item_id, max(business_date) AS last_purchase_date
    FROM stocktake_layer
    WHERE quantity > 0
    GROUP BY ALL
) USING (unit_id, item_id)
WHERE base_quantity > 0 AND (last_purchase_date IS NULL OR count_date - last_purchase_date > 180)
