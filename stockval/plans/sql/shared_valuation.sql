-- Every count with the one before it.
counted AS (
    SELECT unit_id, business_date AS count_date, item_id, quantity AS base_quantity,
           cost AS booked_cost,
           row_number() OVER history AS count_number,
           lag(business_date) OVER history AS previous_date,
           lag(quantity) OVER history AS previous_quantity,
           lag(cost) OVER history AS previous_cost
    FROM stock_count
    WINDOW history AS (PARTITION BY unit_id, item_id ORDER BY business_date)
),
-- Every count with each of its earlier purchases, newest first.
layer AS (
    SELECT c.*, p.purchase_line_id, p.purchase_header_id, p.business_date, p.quantity, p.cost,
           row_number() OVER newest_first AS layer_number,
           sum(p.quantity) OVER newest_first - p.quantity AS newer_quantity,
           newer_quantity < c.base_quantity AS kept,
           CASE WHEN kept THEN least(p.quantity, c.base_quantity - newer_quantity) END AS taken
    FROM counted c
    JOIN purchase p
      ON p.unit_id = c.unit_id AND p.item_id = c.item_id AND p.business_date < c.count_date
    WINDOW newest_first AS (
        PARTITION BY c.unit_id, c.item_id, c.count_date
        ORDER BY p.business_date DESC, p.purchase_header_id DESC, p.purchase_line_id DESC)
),
totalled AS (
    FROM counted
    LEFT JOIN (
        SELECT unit_id, count_date, item_id,
               sum(taken) AS total_quantity, sum(taken * cost) AS total_cost,
               arg_min(cost, layer_number) AS last_cost
        FROM layer
        GROUP BY ALL
    ) USING (unit_id, count_date, item_id)
),
valued AS (
    SELECT *,
           CASE WHEN method = 'last_purchase' THEN last_cost ELSE $quotient END::DECIMAL(38,6) AS fifo,
           round(base_quantity * fifo, 2)::DECIMAL(38,2) AS stock_value
    FROM (
        SELECT *,
               CASE WHEN total_quantity IS NULL THEN 'last_purchase'
                    WHEN total_quantity = base_quantity THEN 'covered'
                    WHEN total_quantity < base_quantity THEN 'topped_up'
                    ELSE 'over_allocated' END AS method,
               CASE WHEN method = 'topped_up' AND previous_date IS NOT NULL
                    THEN least(previous_quantity, base_quantity - total_quantity) END AS top_up,
               CASE method WHEN 'covered' THEN total_cost
                           ELSE total_cost + top_up * previous_cost END AS dividend,
               CASE method WHEN 'covered' THEN total_quantity
                           ELSE total_quantity + top_up END AS divisor
        FROM totalled)
),
stocktake AS (FROM valued WHERE count_date = DATE '2023-12-08'),
stocktake_layer AS (FROM layer WHERE count_date = DATE '2023-12-08'),
-- Every count priced from its own period, without and with the previous count's day.
valued_since AS (
    SELECT unit_id, count_date, item_id, inclusive,
           CASE WHEN base_quantity <= 0 THEN last_cost
                WHEN period_quantity <= base_quantity THEN $quotient END::DECIMAL(38,6) AS fifo
    FROM (
        SELECT *,
               CASE WHEN period_quantity < base_quantity AND previous_quantity IS NOT NULL
                    THEN least(previous_quantity, base_quantity - period_quantity)
                    ELSE 0 END AS top_up,
               period_cost + top_up * coalesce(previous_cost, 0) AS dividend,
               period_quantity + top_up AS divisor
        FROM (
            SELECT t.*,
                   coalesce(sum(l.taken), 0) AS period_quantity,
                   coalesce(sum(l.taken * l.cost), 0) AS period_cost
            FROM (SELECT *, unnest([false, true]) AS inclusive FROM totalled) t
            LEFT JOIN layer l
              ON l.unit_id = t.unit_id AND l.item_id = t.item_id AND l.count_date = t.count_date
             AND l.business_date > coalesce(t.previous_date - t.inclusive::INT, DATE '-infinity')
            GROUP BY ALL))
),
-- The last purchase of each unit, item and day.
day_price AS (
    FROM purchase
    QUALIFY row_number() OVER (PARTITION BY unit_id, item_id, business_date
                               ORDER BY purchase_header_id DESC, purchase_line_id DESC) = 1
),
-- Every request row with the last purchase before it.
request AS (
    SELECT r.*, p.purchase_line_id, p.business_date, p.cost
    FROM valuation_request r
    ASOF LEFT JOIN day_price p
      ON p.unit_id = r.unit_id AND p.item_id = r.item_id AND p.business_date < r.count_date
),
answered_request AS (
    SELECT unit_id, count_date, item_id,
           CASE WHEN v.method IS NULL THEN r.cost ELSE v.fifo END::DECIMAL(38,6) AS fifo
    FROM request r LEFT JOIN valued v USING (unit_id, count_date, item_id)
),
price_before_stocktake AS (
    SELECT unit_id, item_id, arg_max(cost, business_date)::DECIMAL(38,6) AS price
    FROM day_price
    WHERE business_date < DATE '2023-12-08'
    GROUP BY ALL
)
