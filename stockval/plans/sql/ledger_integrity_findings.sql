SELECT 'empty_header' AS finding, purchase_header_id AS record_id
FROM purchase_header ANTI JOIN purchase_line USING (purchase_header_id)
UNION ALL
SELECT 'orphan_line', purchase_line_id
FROM purchase_line ANTI JOIN purchase_header USING (purchase_header_id)
UNION ALL SELECT 'negative_quantity', purchase_line_id FROM purchase_line WHERE quantity < 0
UNION ALL SELECT 'zero_quantity', purchase_line_id FROM purchase_line WHERE quantity = 0
UNION ALL SELECT 'nonpositive_cost', purchase_line_id FROM purchase_line WHERE cost <= 0
UNION ALL
SELECT 'conflicting_cost', purchase_line_id
FROM purchase_line l
WHERE EXISTS (FROM purchase_line o
              WHERE o.purchase_header_id = l.purchase_header_id AND o.item_id = l.item_id
                AND o.cost <> l.cost)
