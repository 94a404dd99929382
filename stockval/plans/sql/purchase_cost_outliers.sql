SELECT purchase_line_id, item_id, cost, median_cost
FROM purchase_line
JOIN (
    SELECT item_id, list(cost ORDER BY cost)[(count(*) + 1) // 2] AS median_cost
    FROM purchase_line
    WHERE cost > 0
    GROUP BY item_id
) USING (item_id)
WHERE cost > 0 AND (cost > 10 * median_cost OR 10 * cost < median_cost)
