SELECT make_timestamp(epoch_us(received_at))::DATE AS received_date,
       sum(deliveries)::BIGINT AS delivered_rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE NOT well_formed) AS malformed_rows,
       coalesce(sum(quantity::DECIMAL(30,2) * cost) FILTER (WHERE well_formed), 0) AS received_value
FROM conformed
JOIN (SELECT feed_id, count(*) AS deliveries FROM line_feed GROUP BY feed_id) USING (feed_id)
WHERE feed = 'line_feed'
GROUP BY ALL
