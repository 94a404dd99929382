SELECT v.unit_id, v.count_date, v.item_id, v.previous_date AS opening_date,
       opening.base_quantity + coalesce(p.quantity, 0) - v.base_quantity AS used_quantity,
       opening.stock_value + coalesce(p.value, 0) - v.stock_value AS cost_of_goods
FROM valued v
LEFT JOIN (
    SELECT unit_id, count_date, item_id, sum(quantity) AS quantity,
           sum(quantity::DECIMAL(30,2) * cost) AS value
    FROM layer
    WHERE business_date >= previous_date
    GROUP BY ALL
) p USING (unit_id, count_date, item_id)
JOIN valued opening
  ON opening.unit_id = v.unit_id AND opening.item_id = v.item_id
 AND opening.count_date = v.previous_date
