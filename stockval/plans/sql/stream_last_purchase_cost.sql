SELECT unit_id, item_id, purchase_line_id, business_date, cost,
       count(*) OVER (PARTITION BY unit_id, item_id) AS line_count
FROM purchase
QUALIFY row_number() OVER (
    PARTITION BY unit_id, item_id
    ORDER BY business_date DESC, purchase_header_id DESC, purchase_line_id DESC) = 1
