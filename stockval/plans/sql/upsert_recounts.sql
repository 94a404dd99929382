SELECT unit_id, business_date, item_id,
       coalesce(sent.quantity, held.quantity) AS quantity, coalesce(sent.cost, held.cost) AS cost,
       CASE WHEN held.quantity IS NULL THEN 'inserted'
            WHEN sent.quantity <> held.quantity OR sent.cost <> held.cost THEN 'updated'
            ELSE 'unchanged' END AS action
FROM inventory held FULL JOIN latest_count sent USING (unit_id, business_date, item_id)
