SELECT purchase_line_id,
       CASE WHEN at_first.tier IS NULL THEN 'live'
            ELSE coalesce(after_load.tier, 'restored') END AS tier
FROM loaded_line
LEFT JOIN spent_line at_first USING (purchase_line_id)
LEFT JOIN (
    WITH purchase AS (FROM loaded_line JOIN loaded_header USING (purchase_header_id)),
    stock_count AS (FROM loaded_count),
    $valuation,
    $archive
    FROM spent_line
) after_load USING (purchase_line_id)
