SELECT unit_id, count_date, item_id, previous_date,
       least(previous_quantity, base_quantity - sum(taken)) AS top_up_quantity,
       sum(taken) FILTER (WHERE business_date < previous_date) AS old_quantity,
       sum(taken * cost) FILTER (WHERE business_date < previous_date) AS old_value
FROM layer
GROUP BY unit_id, count_date, item_id, previous_date, previous_quantity, base_quantity
HAVING top_up_quantity > 0 AND old_quantity > 0
