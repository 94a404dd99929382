SELECT table_name, key_text, count(*) - count(feed_id) AS stored_rows, count(feed_id) AS feed_rows
FROM (FROM stored_key UNION ALL BY NAME SELECT table_name, key_text, feed_id FROM conformed)
WHERE key_text IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
