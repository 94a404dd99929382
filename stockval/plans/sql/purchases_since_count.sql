SELECT purchase_line_id, unit_id, item_id, previous_date, count_date, business_date, quantity, cost
FROM layer
WHERE previous_date IS NULL OR business_date > previous_date
