SELECT purchase_line_id, coalesce(tier, 'live') AS tier
FROM purchase_line LEFT JOIN spent_line USING (purchase_line_id)
