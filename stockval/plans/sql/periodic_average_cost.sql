WITH RECURSIVE period AS MATERIALIZED (
    SELECT unit_id, item_id, count_date, count_number, previous_quantity,
           coalesce(quantity, 0) AS received_quantity, coalesce(value, 0) AS received_value
    FROM counted
    LEFT JOIN (
        SELECT unit_id, item_id, count_date, sum(quantity) AS quantity,
               sum(quantity::DECIMAL(30,2) * cost) AS value
        FROM layer
        WHERE quantity > 0 AND (previous_date IS NULL OR business_date >= previous_date)
        GROUP BY ALL
    ) USING (unit_id, item_id, count_date)
), averaged AS (
    SELECT DISTINCT unit_id, item_id, 0::BIGINT AS count_number, NULL::DATE AS count_date,
           NULL::DECIMAL(38,6) AS average_cost
    FROM inventory
    UNION ALL
    SELECT unit_id, item_id, count_number, count_date,
           CASE WHEN divisor = 0 THEN average_cost ELSE $quotient END
    FROM (
        SELECT p.*, a.average_cost,
               CASE WHEN previous_quantity > 0 AND average_cost IS NOT NULL
                    THEN previous_quantity ELSE 0 END AS opening,
               coalesce(opening * average_cost, 0) + received_value AS dividend,
               opening + received_quantity AS divisor
        FROM averaged a
        JOIN period p
          ON p.unit_id = a.unit_id AND p.item_id = a.item_id AND p.count_number = a.count_number + 1)
)
SELECT unit_id, count_date, item_id, average_cost FROM averaged WHERE count_number > 0
