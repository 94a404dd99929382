SELECT unit_id, business_date AS count_date, item_id, i.quantity AS base_quantity,
       count(*) AS line_count, sum(p.quantity) AS purchased_quantity,
       sum(p.quantity::DECIMAL(30,2) * p.cost) AS purchased_value
FROM inventory i JOIN purchase p USING (unit_id, business_date, item_id)
GROUP BY ALL
