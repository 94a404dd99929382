SELECT unit_id, count_date, item_id, v.fifo, s.fifo AS since_count_fifo, i.fifo AS inclusive_fifo,
       v.fifo IS DISTINCT FROM s.fifo OR v.fifo IS DISTINCT FROM i.fifo AS differs
FROM valued v
JOIN (FROM valued_since WHERE NOT inclusive) s USING (unit_id, count_date, item_id)
JOIN (FROM valued_since WHERE inclusive) i USING (unit_id, count_date, item_id)
