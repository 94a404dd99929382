SELECT unit_id, count_date, item_id, base_quantity, total_quantity,
       total_quantity - base_quantity AS excess_quantity
FROM totalled
WHERE total_quantity > base_quantity
