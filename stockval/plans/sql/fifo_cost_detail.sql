SELECT unit_id, item_id, base_quantity,
       coalesce(s.method, 'last_purchase') AS method,
       CASE WHEN s.method IS NULL THEN price ELSE s.fifo END AS fifo,
       CASE WHEN price IS NULL THEN 'never_purchased'
            WHEN s.method IS NULL OR s.fifo IS NOT NULL THEN NULL
            WHEN s.method = 'over_allocated' THEN 'over_allocated'
            WHEN divisor = 0 THEN 'zero_divisor'
            ELSE 'no_earlier_count' END AS null_reason
FROM (SELECT unit_id, item_id FROM price_before_stocktake
      UNION SELECT unit_id, item_id FROM inventory WHERE business_date <= DATE '2023-12-08')
LEFT JOIN stocktake s USING (unit_id, item_id)
LEFT JOIN price_before_stocktake USING (unit_id, item_id)
