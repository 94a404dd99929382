SELECT unit_id, count_date, item_id, base_quantity AS quantity, method, fifo, stock_value
FROM valued
