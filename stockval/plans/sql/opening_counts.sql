SELECT unit_id, item_id, business_date + 1 AS business_date, quantity, cost
FROM (
    FROM purchase
    QUALIFY row_number() OVER (PARTITION BY unit_id, item_id
                               ORDER BY business_date, purchase_header_id, purchase_line_id) = 1
) p
WHERE NOT EXISTS (FROM inventory i
                  WHERE i.unit_id = p.unit_id AND i.item_id = p.item_id
                    AND i.business_date <= p.business_date + 1)
