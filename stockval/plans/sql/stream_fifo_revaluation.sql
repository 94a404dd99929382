SELECT unit_id, item_id, base_quantity AS quantity, fifo FROM stocktake
