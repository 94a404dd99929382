SELECT unit_id, count_date, item_id,
       sum(greatest(least(quantity, base_quantity - cheaper), 0) * cost) AS low_value,
       sum(greatest(least(quantity, base_quantity - dearer), 0) * cost) AS high_value
FROM (
    SELECT *,
           sum(quantity) OVER (own ORDER BY business_date DESC, cost, purchase_line_id)
               - quantity AS cheaper,
           sum(quantity) OVER (own ORDER BY business_date DESC, cost DESC, purchase_line_id)
               - quantity AS dearer
    FROM layer
    WHERE quantity > 0 AND base_quantity > 0
    WINDOW own AS (PARTITION BY unit_id, item_id, count_date))
GROUP BY unit_id, count_date, item_id
HAVING low_value <> high_value
