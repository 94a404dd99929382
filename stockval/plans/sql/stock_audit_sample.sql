SELECT unit_id, item_id, stock_value,
       len([k FOR k IN range(1, 21)
            IF 40 * (reached - stock_value) < (2 * k - 1) * total
           AND (2 * k - 1) * total <= 40 * reached])::INT AS hits
FROM (
    SELECT *, sum(stock_value) OVER (PARTITION BY unit_id ORDER BY item_id) AS reached,
           sum(stock_value) OVER (PARTITION BY unit_id) AS total
    FROM stocktake
    WHERE stock_value > 0)
WHERE hits > 0
