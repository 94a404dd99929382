SELECT purchase_line_id, purchase_header_id, unit_id, business_date, item_id, quantity, cost
FROM loaded_line LEFT JOIN loaded_header USING (purchase_header_id)
