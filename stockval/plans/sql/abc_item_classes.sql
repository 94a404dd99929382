SELECT item_id, stock_value, row_number() OVER ranking AS value_rank,
       CASE WHEN sum(stock_value) OVER ranking - stock_value < 0.80 * sum(stock_value) OVER () THEN 'A'
            WHEN sum(stock_value) OVER ranking - stock_value < 0.95 * sum(stock_value) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM (SELECT item_id, sum(stock_value) AS stock_value FROM stocktake GROUP BY item_id)
WHERE stock_value > 0
WINDOW ranking AS (ORDER BY stock_value DESC, item_id)
