SELECT unit_id,
       row_number() OVER (PARTITION BY unit_id ORDER BY stock_value DESC, item_id)::INT AS value_rank,
       item_id, base_quantity AS quantity, fifo, stock_value
FROM stocktake
WHERE stock_value > 0
QUALIFY value_rank <= 10
