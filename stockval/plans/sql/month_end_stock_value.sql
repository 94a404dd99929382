WITH unit_month AS (
    SELECT unit_id, last_day(unnest(generate_series(
               date_trunc('month', min(business_date)),
               (SELECT date_trunc('month', max(business_date)) FROM inventory),
               INTERVAL 1 MONTH))) AS month_end
    FROM inventory
    GROUP BY unit_id
), standing AS (
    SELECT m.unit_id, month_end, fifo, stock_value
    FROM unit_month m JOIN valued v ON v.unit_id = m.unit_id AND v.count_date <= m.month_end
    QUALIFY row_number() OVER (PARTITION BY m.unit_id, month_end, item_id ORDER BY count_date DESC) = 1
)
SELECT unit_id, month_end, count(*) AS item_count, count(*) - count(fifo) AS unvalued_count,
       coalesce(sum(stock_value), 0) AS stock_value
FROM standing
GROUP BY ALL
