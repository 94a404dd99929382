-- The lines that no valuation from the stocktake on reaches.
spent_line AS (
    WITH old AS (
        SELECT *, row_number() OVER (
            PARTITION BY unit_id, item_id
            ORDER BY business_date DESC, purchase_header_id DESC, purchase_line_id DESC) AS place
        FROM purchase
        WHERE business_date < DATE '2023-12-08'
    ), reached AS (
        SELECT purchase_line_id
        FROM layer
        WHERE count_date >= DATE '2023-12-08'
        QUALIFY layer_number <= max(layer_number) FILTER (WHERE kept)
                                OVER (PARTITION BY unit_id, item_id, count_date)
    )
    SELECT purchase_line_id, 'archive' AS tier
    FROM old ANTI JOIN reached USING (purchase_line_id)
    WHERE place > 1
)
