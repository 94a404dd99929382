SELECT purchase_header_id, min(purchase_header_id) OVER copies AS group_id,
       count(*) OVER copies AS group_size, line_count, document_value
FROM (
    SELECT purchase_header_id, unit_id, business_date, count(*) AS line_count,
           sum(quantity::DECIMAL(30,2) * cost) AS document_value,
           list_sort(list(concat_ws(' ', item_id, quantity, cost))) AS content
    FROM purchase
    GROUP BY ALL)
WINDOW copies AS (PARTITION BY unit_id, business_date, content)
QUALIFY group_size > 1
