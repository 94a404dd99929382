SELECT purchase_line_id, unit_id, item_id, business_date, quantity, cost, net_quantity
FROM net_receipt
