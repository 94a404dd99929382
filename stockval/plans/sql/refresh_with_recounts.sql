WITH $runs,
-- Every version of a count that is known after each run. The stored one has no time of arrival.
count_version AS (
    SELECT unnest(range(first_run, 4))::INT AS run, *
    FROM (SELECT 0 AS first_run, * FROM inventory
          UNION ALL BY NAME
          SELECT d.run AS first_run, c.*
          FROM conformed c JOIN delivery d ON d.kind = c.kind AND d.id = c.batch_id
          WHERE feed = 'count_feed' AND well_formed)
),
run_cost AS (
    WITH purchase AS (FROM run_purchase),
    stock_count AS (
        SELECT {'run': run, 'id': c.unit_id} AS unit_id, business_date, item_id, quantity, cost
        FROM count_version c
        QUALIFY row_number() OVER (PARTITION BY run, c.unit_id, business_date, item_id
                                   ORDER BY received_at DESC NULLS LAST, feed_id DESC) = 1),
    $valuation
    SELECT v.unit_id.run AS run, v.unit_id.id AS unit_id, count_date, item_id,
           base_quantity AS quantity, fifo
    FROM valued v
)
FROM run_cost
WINDOW runs AS (PARTITION BY unit_id, count_date, item_id ORDER BY run)
QUALIFY quantity IS DISTINCT FROM lag(quantity) OVER runs
     OR fifo IS DISTINCT FROM lag(fifo) OVER runs
