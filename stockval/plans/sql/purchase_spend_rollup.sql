SELECT CASE WHEN unit_id IS NOT NULL AND month_start IS NOT NULL THEN 'unit_month'
            WHEN unit_id IS NOT NULL THEN 'unit'
            WHEN month_start IS NOT NULL THEN 'month'
            ELSE 'total' END AS level,
       unit_id, month_start, count(DISTINCT purchase_header_id) AS document_count,
       count(*) AS line_count,
       coalesce(sum(value) FILTER (WHERE quantity > 0), 0) AS gross_value,
       coalesce(sum(value) FILTER (WHERE quantity < 0), 0) AS returned_value
FROM (SELECT *, date_trunc('month', business_date)::DATE AS month_start,
             quantity::DECIMAL(30,2) * cost AS value
      FROM purchase)
GROUP BY CUBE (unit_id, month_start)
HAVING count(*) > 0
