SELECT unit_id, item_id, business_date, divisor AS total_quantity, $quotient AS average_cost
FROM (
    SELECT DISTINCT unit_id, item_id, business_date, sum(quantity) OVER recent AS divisor,
           sum(quantity::DECIMAL(30,2) * cost) OVER recent AS dividend
    FROM purchase
    WHERE quantity > 0
    WINDOW recent AS (PARTITION BY unit_id, item_id ORDER BY business_date
                      RANGE BETWEEN INTERVAL 89 DAYS PRECEDING AND CURRENT ROW))
