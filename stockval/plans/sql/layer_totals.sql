SELECT unit_id, item_id, base_quantity, layer_count, divisor AS total_quantity,
       dividend AS total_cost, covered_quantity, $quotient AS average_cost
FROM (
    SELECT unit_id, item_id, base_quantity, count(*) AS layer_count, sum(taken) AS divisor,
           sum(taken * cost) AS dividend,
           max(least(newer_quantity + quantity, base_quantity)) AS covered_quantity
    FROM stocktake_layer
    WHERE kept
    GROUP BY ALL)
