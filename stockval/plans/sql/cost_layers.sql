SELECT count_date, purchase_line_id, unit_id, item_id, business_date, cost, taken AS taken_quantity
FROM layer
WHERE kept
