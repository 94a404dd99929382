WITH monthly AS (
    SELECT unit_id, item_id, date_trunc('month', business_date)::DATE AS month_start,
           sum(quantity) AS bought, sum(quantity::DECIMAL(30,2) * cost) / sum(quantity) AS price
    FROM purchase
    WHERE quantity > 0 AND cost > 0
    GROUP BY ALL
)
SELECT m.unit_id, m.month_start, count(*) AS matched_items,
       sum(e.bought * m.price) / sum(e.bought * e.price) AS price_index
FROM monthly m
JOIN monthly e
  ON e.unit_id = m.unit_id AND e.item_id = m.item_id
 AND e.month_start + INTERVAL 1 MONTH = m.month_start
GROUP BY ALL
