WITH $runs,
run_cost AS (
    WITH purchase AS (FROM run_purchase),
    stock_count AS (
        SELECT {'run': run, 'id': unit_id} AS unit_id, business_date, item_id, quantity, cost
        FROM ledger_row
        WHERE table_name = 'inventory'),
    $valuation
    SELECT v.unit_id.run AS run, v.unit_id.id AS unit_id, count_date, item_id,
           base_quantity AS quantity, fifo
    FROM valued v
)
FROM run_cost
WINDOW runs AS (PARTITION BY unit_id, count_date, item_id ORDER BY run)
QUALIFY row_number() OVER runs = 1 OR fifo IS DISTINCT FROM lag(fifo) OVER runs
