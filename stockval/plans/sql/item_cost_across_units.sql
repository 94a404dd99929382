SELECT item_id, unit_count, divisor AS total_quantity, low_fifo, high_fifo, $quotient AS mean_fifo
FROM (
    SELECT item_id, count(*) AS unit_count, sum(base_quantity) AS divisor, min(fifo) AS low_fifo,
           max(fifo) AS high_fifo, sum(base_quantity * fifo) AS dividend
    FROM stocktake
    WHERE base_quantity > 0 AND fifo IS NOT NULL
    GROUP BY item_id)
