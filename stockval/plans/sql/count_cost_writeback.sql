SELECT unit_id, count_date AS business_date, item_id, base_quantity AS quantity,
       CASE WHEN booked_cost = 0 THEN coalesce(try_cast(round(fifo, 2) AS DECIMAL(8,2)), booked_cost)
            ELSE booked_cost END AS cost,
       cost <> booked_cost AS updated
FROM valued
