SELECT unit_id, item_id, base_quantity AS quantity, fifo, replacement_cost,
       round(base_quantity * (fifo - replacement_cost), 2)::DECIMAL(38,2) AS writedown
FROM stocktake
JOIN (
    SELECT unit_id, item_id, arg_min(cost, layer_number) AS replacement_cost
    FROM stocktake_layer
    WHERE quantity > 0 AND cost > 0
    GROUP BY ALL
) USING (unit_id, item_id)
WHERE base_quantity > 0 AND fifo > replacement_cost
