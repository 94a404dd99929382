WITH
split AS (
    SELECT doc_id, item_id, row_number() OVER () AS text_number, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
word AS (
    SELECT * EXCLUDE (words), len(words) AS n_words,
           unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
),
ahead AS (
    SELECT *, list(word) OVER thirteen AS words
    FROM word
    WINDOW thirteen AS (
        PARTITION BY text_number ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
item_window AS (
    SELECT item_id::VARCHAR AS item, words FROM ahead
    WHERE doc_id IS NULL AND place <= greatest(n_words - 12, 1)
),
document_window AS (
    SELECT doc_id, place, length, words[1:length] AS words
    FROM ahead JOIN (SELECT DISTINCT len(words) AS length FROM item_window) ON length <= len(words)
),
hit AS (
    SELECT doc_id, item, unnest(range(place, place + length)) AS place
    FROM document_window JOIN item_window USING (words)
)
SELECT doc_id, coalesce(any_value(len(words)), 0) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hit USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
