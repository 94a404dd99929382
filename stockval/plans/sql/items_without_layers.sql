SELECT unit_id, count_date, item_id,
       CASE WHEN unit_id IS NULL OR count_date IS NULL OR item_id IS NULL THEN 'incomplete'
            WHEN purchase_line_id IS NULL THEN 'no_purchases'
            WHEN base_quantity IS NULL THEN 'no_count'
            ELSE 'no_stock' END AS reason
FROM request LEFT JOIN totalled USING (unit_id, count_date, item_id)
WHERE total_quantity IS NULL
