SELECT step::INT AS step, table_name, step <= 5 AS present,
       CASE WHEN step IN (1, 5) THEN 0
            WHEN step = 4 AND table_name = 'cost_worklist' THEN given + 3
            WHEN step <= 4 THEN given END AS row_count
FROM (
    SELECT *, unnest(range(1, 8)) AS step
    FROM (SELECT 'purchase_header' AS table_name, count(*) AS given FROM purchase_header
          UNION ALL SELECT 'purchase_line', count(*) FROM purchase_line
          UNION ALL SELECT 'inventory', count(*) FROM inventory
          UNION ALL SELECT 'cost_worklist', count(*) FROM cost_worklist))
