-- Each received count is valued as a history of its own, with its stored predecessors.
WITH received AS (
    SELECT *, row_number() OVER (ORDER BY unit_id, business_date, item_id) AS history
    FROM latest_count
), purchase AS (
    SELECT p.* REPLACE (r.history AS unit_id)
    FROM (FROM purchase_line JOIN purchase_header USING (purchase_header_id)) p
    JOIN received r ON r.unit_id = p.unit_id AND r.item_id = p.item_id
), stock_count AS (
    SELECT history AS unit_id, business_date, item_id, quantity, cost FROM received
    UNION ALL
    SELECT r.history, i.business_date, i.item_id, i.quantity, i.cost
    FROM received r
    ASOF JOIN inventory i
      ON i.unit_id = r.unit_id AND i.item_id = r.item_id AND i.business_date < r.business_date
),
$valuation
SELECT r.unit_id, v.count_date, r.item_id, r.quantity, v.fifo
FROM received r JOIN valued v ON v.unit_id = r.history AND v.count_date = r.business_date
