SELECT unit_id, item_id, (last_date - first_date)::INT AS span_days, used_quantity, mean_quantity,
       CASE WHEN used_quantity > 0 THEN mean_quantity * span_days / used_quantity END AS days_on_hand
FROM (
    SELECT *, first_quantity - last_quantity + (
               SELECT coalesce(sum(p.quantity), 0)
               FROM purchase p
               WHERE p.unit_id = s.unit_id AND p.item_id = s.item_id
                 AND p.business_date >= s.first_date AND p.business_date < s.last_date
           ) AS used_quantity
    FROM (
        SELECT unit_id, item_id, min(business_date) AS first_date, max(business_date) AS last_date,
               arg_min(quantity, business_date) AS first_quantity,
               arg_max(quantity, business_date) AS last_quantity, avg(quantity) AS mean_quantity
        FROM inventory
        GROUP BY ALL
        HAVING count(*) > 1) s)
