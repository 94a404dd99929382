SELECT purchase_line_id, unit_id, item_id, business_date, quantity, cost, base_quantity,
       newer_quantity + quantity AS running_quantity,
       least(running_quantity, base_quantity) AS capped_quantity,
       kept, coalesce(taken, 0) AS taken_quantity
FROM stocktake_layer
