-- The monthly run that loads each batch.
delivery AS (
    SELECT kind, batch_id AS id,
           CASE WHEN max(epoch_us(received_at)) < epoch_us(TIMESTAMP '2024-02-01') THEN 1
                WHEN max(epoch_us(received_at)) < epoch_us(TIMESTAMP '2024-03-01') THEN 2
                ELSE 3 END AS run
    FROM conformed
    GROUP BY kind, batch_id
),
-- Loading run after run is loading all batches in the order of their run, then their id.
ledger_row AS (
    WITH header_feed AS (
        SELECT f.* REPLACE ({'run': run, 'id': id} AS batch_id)
        FROM main.header_feed f JOIN delivery ON kind = 'purchase' AND id = batch_id),
    line_feed AS (
        SELECT f.* REPLACE ({'run': run, 'id': id} AS batch_id)
        FROM main.line_feed f JOIN delivery ON kind = 'purchase' AND id = batch_id),
    count_feed AS (
        SELECT f.* REPLACE ({'run': run, 'id': id} AS batch_id)
        FROM main.count_feed f JOIN delivery ON kind = 'count' AND id = batch_id),
    $feeds
    SELECT unnest(range(first_run, 4))::INT AS run, *
    FROM (SELECT 0 AS first_run, * FROM stored_row
          UNION ALL BY NAME
          SELECT batch_id.run AS first_run, * FROM accepted)
),
-- The ledger after each run is valued as if it belonged to units of its own.
run_purchase AS (
    SELECT {'run': run, 'id': h.unit_id} AS unit_id, h.business_date, purchase_header_id,
           l.purchase_line_id, l.item_id, l.quantity, l.cost
    FROM ledger_row l JOIN ledger_row h USING (run, purchase_header_id)
    WHERE l.table_name = 'purchase_line' AND h.table_name = 'purchase_header'
)
