SELECT unit_id, count_date, count(*) AS item_count, count(*) - count(fifo) AS unvalued_count,
       coalesce(sum(stock_value), 0) AS stock_value,
       sum(base_quantity::DECIMAL(30,2) * booked_cost) AS booked_value
FROM valued
GROUP BY ALL
