SELECT unit_id, business_date, count(is_header) AS header_count, count(line_value) AS line_count,
       coalesce(sum(line_value), 0)::DECIMAL(38,4) AS purchase_value, count(is_count) AS count_rows
FROM (SELECT unit_id, business_date, true AS is_header FROM purchase_header
      UNION ALL BY NAME
      SELECT unit_id, business_date, quantity::DECIMAL(30,2) * cost AS line_value
      FROM purchase_line LEFT JOIN purchase_header USING (purchase_header_id)
      UNION ALL BY NAME
      SELECT unit_id, business_date, true AS is_count FROM inventory)
GROUP BY ALL
