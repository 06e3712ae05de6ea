WITH texts AS (
    SELECT true AS is_document, doc_id AS id, text FROM documents
    UNION ALL
    SELECT false, item_id, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, is_document, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS (
    SELECT doc, is_document, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM placed
), hits AS (
    SELECT own.doc, item.id::VARCHAR AS item_id, unnest(range(own.place, own.place + len(item.ahead))) AS place
    FROM windows own JOIN windows item ON own.word = item.word AND own.ahead[:len(item.ahead)] = item.ahead
    WHERE own.is_document AND NOT item.is_document AND len(item.ahead) = least(item.n_words, 10)
), totals AS (
    SELECT doc, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals USING (doc)
WHERE is_document
