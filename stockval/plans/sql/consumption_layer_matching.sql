WITH stretch AS (
    SELECT *, sum(quantity) OVER (PARTITION BY unit_id, item_id
                                  ORDER BY business_date, purchase_header_id, purchase_line_id) AS ends
    FROM purchase
    WHERE quantity > 0
), marked AS (
    SELECT unit_id, item_id, count_date,
           greatest(0, max(coalesce(received, 0) - greatest(base_quantity, 0))
                       OVER (PARTITION BY unit_id, item_id ORDER BY count_date)) AS mark
    FROM counted
    LEFT JOIN (
        SELECT unit_id, item_id, count_date, sum(quantity) AS received
        FROM layer WHERE quantity > 0 GROUP BY ALL
    ) USING (unit_id, item_id, count_date)
), period AS (
    SELECT *, lag(mark, 1, 0) OVER (PARTITION BY unit_id, item_id ORDER BY count_date) AS earlier_mark
    FROM marked
)
SELECT count_date, purchase_line_id, unit_id, item_id,
       least(mark, ends) - greatest(earlier_mark, ends - quantity) AS used_quantity,
       used_quantity * cost AS used_value
FROM period JOIN stretch USING (unit_id, item_id)
WHERE used_quantity > 0
