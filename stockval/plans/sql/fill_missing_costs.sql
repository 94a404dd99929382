SELECT v.unit_id, v.count_date, v.item_id, p.unit_id AS source_unit_id,
       p.business_date AS source_date, p.cost AS proposed_cost
FROM (FROM valued WHERE fifo IS NULL) v
ASOF LEFT JOIN (
    FROM purchase
    WHERE quantity > 0 AND cost > 0
    QUALIFY row_number() OVER (PARTITION BY item_id, business_date
                               ORDER BY purchase_header_id DESC, purchase_line_id DESC) = 1
) p ON p.item_id = v.item_id AND p.business_date < v.count_date
