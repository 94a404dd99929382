SELECT 'purchase_header' AS table_name, count(*) AS row_count,
       count(*) - count(purchase_header_id || unit_id || business_date) AS incomplete_rows,
       count(*) - count(DISTINCT [purchase_header_id]) AS surplus_rows
FROM purchase_header
UNION ALL
SELECT 'purchase_line', count(*),
       count(*) - count(purchase_line_id || purchase_header_id || item_id || quantity || cost),
       count(*) - count(DISTINCT [purchase_line_id])
FROM purchase_line
UNION ALL
SELECT 'inventory', count(*),
       count(*) - count(unit_id || business_date || item_id || quantity || cost),
       count(*) - count(DISTINCT (unit_id, business_date, item_id))
FROM inventory
