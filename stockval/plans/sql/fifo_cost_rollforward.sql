WITH RECURSIVE unsettled AS MATERIALIZED (
    FROM valued
), settled AS (
    SELECT DISTINCT unit_id, item_id, 0::BIGINT AS count_number, NULL::DATE AS count_date,
           NULL::DECIMAL(38,6) AS fifo, NULL::DECIMAL(8,2) AS settled_cost
    FROM inventory
    UNION ALL
    SELECT unit_id, item_id, count_number, count_date,
           CASE WHEN method = 'topped_up' THEN $quotient ELSE own_fifo END AS fifo,
           coalesce(nullif(booked_cost, 0), try_cast(round(fifo, 2) AS DECIMAL(8,2)), 0)
    FROM (
        SELECT v.unit_id, v.item_id, v.count_number, v.count_date, v.method, v.booked_cost,
               v.fifo AS own_fifo, v.total_cost + v.top_up * s.settled_cost AS dividend, v.divisor
        FROM settled s
        JOIN unsettled v
          ON v.unit_id = s.unit_id AND v.item_id = s.item_id AND v.count_number = s.count_number + 1)
)
SELECT unit_id, count_date, item_id, fifo, settled_cost FROM settled WHERE count_number > 0
