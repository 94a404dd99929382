SELECT purchase_line_id, unit_id, item_id, business_date, quantity, cost,
       row_number() OVER newest_first AS layer_number,
       sum(quantity) OVER newest_first AS running_quantity
FROM purchase
WHERE business_date < DATE '2023-12-08'
WINDOW newest_first AS (PARTITION BY unit_id, item_id
                        ORDER BY business_date DESC, purchase_header_id DESC, purchase_line_id DESC)
