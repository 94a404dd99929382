SELECT unit_id,
       CASE WHEN count_date - business_date > 365 THEN '366+'
            WHEN count_date - business_date > 180 THEN '181-365'
            WHEN count_date - business_date > 90 THEN '91-180'
            WHEN count_date - business_date > 30 THEN '31-90'
            ELSE '1-30' END AS age_band,
       count(DISTINCT item_id) AS item_count, count(*) AS layer_count,
       sum(taken * cost) AS layer_value
FROM stocktake_layer
WHERE kept
GROUP BY ALL
