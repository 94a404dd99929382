-- The open layers form a stack. A layer keeps what lies below the stack's lowest later height.
net_receipt AS (
    WITH summed AS (
        SELECT *, row_number() OVER oldest_first AS place, sum(quantity) OVER oldest_first AS total
        FROM purchase
        WINDOW oldest_first AS (PARTITION BY unit_id, item_id
                                ORDER BY business_date, purchase_header_id, purchase_line_id)
    ), stacked AS (
        SELECT *, total - least(0, min(total) OVER (PARTITION BY unit_id, item_id ORDER BY place))
                  AS height
        FROM summed
    )
    SELECT *, greatest(0, min(height) OVER (PARTITION BY unit_id, item_id ORDER BY place DESC)
                          - (height - quantity))::DECIMAL(12,2) AS net_quantity
    FROM stacked
    QUALIFY quantity > 0
)
