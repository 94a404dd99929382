SELECT unit_id, count_date, item_id, base_quantity - total_quantity AS shortfall, previous_date,
       previous_cost, top_up AS top_up_quantity, fifo
FROM valued
WHERE total_quantity < base_quantity
