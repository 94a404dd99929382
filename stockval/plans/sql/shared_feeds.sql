-- The distinct rows of all three feeds.
delivered AS (
    SELECT DISTINCT 'header_feed' AS feed, * FROM header_feed
    UNION ALL BY NAME SELECT DISTINCT 'line_feed' AS feed, * FROM line_feed
    UNION ALL BY NAME SELECT DISTINCT 'count_feed' AS feed, * FROM count_feed
),
conformed AS (
    SELECT *,
           CASE feed WHEN 'count_feed' THEN 'count' ELSE 'purchase' END AS kind,
           CASE feed WHEN 'header_feed' THEN 'purchase_header'
                     WHEN 'line_feed' THEN 'purchase_line' ELSE 'inventory' END AS table_name,
           CASE feed WHEN 'header_feed' THEN purchase_header_id
                     WHEN 'line_feed' THEN purchase_line_id
                     ELSE unit_id || '|' || business_date || '|' || item_id END AS key_text,
           CASE feed WHEN 'header_feed' THEN key_text || unit_id || business_date
                     WHEN 'line_feed' THEN key_text || purchase_header_id || item_id || quantity || cost
                     ELSE key_text || quantity || cost END IS NOT NULL AS well_formed
    FROM (
        SELECT feed, feed_id, batch_id, received_at, unit_id, item_id,
               CASE WHEN regexp_full_match(trim(purchase_line_id, ' '),
                                           '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){4}[[:xdigit:]]{8}')
                    THEN lower(trim(purchase_line_id, ' ')) END AS purchase_line_id,
               CASE WHEN regexp_full_match(trim(purchase_header_id, ' '),
                                           '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){4}[[:xdigit:]]{8}')
                    THEN lower(trim(purchase_header_id, ' ')) END AS purchase_header_id,
               CASE WHEN regexp_full_match(trim(business_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND trim(business_date, ' ') >= '0001'
                    THEN try_cast(trim(business_date, ' ') AS DATE) END AS business_date,
               CASE WHEN regexp_full_match(trim(quantity, ' '), '-?[0-9]+([.][0-9]+)?')
                    THEN try_cast(try_cast(quantity AS DECIMAL(38,2)) AS DECIMAL(12,2)) END AS quantity,
               CASE WHEN regexp_full_match(trim(cost, ' '), '-?[0-9]+([.][0-9]+)?')
                    THEN try_cast(try_cast(cost AS DECIMAL(38,2)) AS DECIMAL(8,2)) END AS cost
        FROM delivered)
),
stored_key AS (
    SELECT 'purchase_header' AS table_name, purchase_header_id AS key_text FROM purchase_header
    UNION ALL SELECT 'purchase_line', purchase_line_id FROM purchase_line
    UNION ALL SELECT 'inventory', unit_id || '|' || business_date || '|' || item_id FROM inventory
),
screened AS (
    SELECT kind, batch_id, count(*) AS row_count,
           CASE WHEN NOT bool_and(well_formed) THEN 'malformed'
                WHEN count(DISTINCT (table_name, key_text)) < count(*) THEN 'repeated_key'
                WHEN bool_or(is_stored) THEN 'stored_key' END AS fault,
           list(table_name || key_text) FILTER (WHERE claimants > 1) AS shared_keys
    FROM (SELECT *, count(*) OVER (PARTITION BY table_name, key_text) AS claimants FROM conformed)
    LEFT JOIN (SELECT *, true AS is_stored FROM stored_key) USING (table_name, key_text)
    GROUP BY kind, batch_id
),
-- Sound batches that share a key are taken one by one, with the keys accepted so far.
verdict AS (
    WITH RECURSIVE rival AS (
        SELECT *, row_number() OVER (ORDER BY kind, batch_id) AS turn
        FROM screened
        WHERE fault IS NULL AND shared_keys IS NOT NULL
    ), walk AS (
        SELECT 0::BIGINT AS turn, false AS lost, []::VARCHAR[] AS taken
        UNION ALL
        SELECT r.turn, list_has_any(w.taken, r.shared_keys),
               CASE WHEN list_has_any(w.taken, r.shared_keys) THEN w.taken
                    ELSE w.taken || r.shared_keys END
        FROM walk w JOIN rival r ON r.turn = w.turn + 1
    )
    SELECT kind, batch_id, row_count,
           coalesce(fault, CASE WHEN lost THEN 'earlier_batch' ELSE 'accepted' END) AS verdict
    FROM screened
    LEFT JOIN (SELECT kind, batch_id, lost FROM rival JOIN walk USING (turn)) USING (kind, batch_id)
),
accepted AS (FROM conformed JOIN verdict USING (kind, batch_id) WHERE verdict = 'accepted'),
loaded_header AS (
    FROM purchase_header
    UNION ALL
    SELECT purchase_header_id, unit_id, business_date FROM accepted WHERE feed = 'header_feed'
),
loaded_line AS (
    FROM purchase_line
    UNION ALL
    SELECT purchase_line_id, purchase_header_id, item_id, quantity, cost
    FROM accepted WHERE feed = 'line_feed'
),
loaded_count AS (
    FROM inventory
    UNION ALL
    SELECT unit_id, business_date, item_id, quantity, cost FROM accepted WHERE feed = 'count_feed'
),
latest_count AS (
    SELECT unit_id, business_date, item_id, quantity, cost
    FROM conformed
    WHERE feed = 'count_feed' AND well_formed
    QUALIFY row_number() OVER (PARTITION BY key_text ORDER BY received_at DESC, feed_id DESC) = 1
),
merged_worklist AS (
    FROM cost_worklist
    UNION ALL
    FROM worklist_feed ANTI JOIN cost_worklist USING (item_id)
),
stored_row AS (
    SELECT table_name, purchase_line_id, purchase_header_id, unit_id, business_date, item_id,
           quantity, cost
    FROM (SELECT 'purchase_header' AS table_name, * FROM purchase_header
          UNION ALL BY NAME SELECT 'purchase_line' AS table_name, * FROM purchase_line
          UNION ALL BY NAME SELECT 'inventory' AS table_name, * FROM inventory
          UNION ALL BY NAME SELECT 'cost_worklist' AS table_name, * FROM cost_worklist)
)
