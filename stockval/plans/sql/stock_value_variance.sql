SELECT v.unit_id, v.count_date, v.item_id, v.previous_date,
       round((v.base_quantity - o.base_quantity) * o.fifo, 2)::DECIMAL(38,2) AS quantity_effect,
       round(v.base_quantity * (v.fifo - o.fifo), 2)::DECIMAL(38,2) AS cost_effect
FROM valued v
JOIN valued o ON o.unit_id = v.unit_id AND o.item_id = v.item_id AND o.count_date = v.previous_date
WHERE v.fifo IS NOT NULL AND o.fifo IS NOT NULL
