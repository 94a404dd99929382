SELECT item_id, count(*) AS line_count, exp(30 * regr_slope(log_cost, day)) AS monthly_factor,
       exp(regr_intercept(log_cost, day)) AS fitted_cost
FROM (
    SELECT item_id, ln(cost) AS log_cost,
           business_date - max(business_date) OVER (PARTITION BY item_id) AS day
    FROM purchase
    WHERE quantity > 0 AND cost > 0)
GROUP BY item_id
HAVING count(DISTINCT day) > 1
