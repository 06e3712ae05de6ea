WITH worded AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc, doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), windows AS (
    SELECT *, CASE WHEN place + 12 <= n_words THEN
        string_agg(word, ' ') OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    END AS passage
    FROM placed
), judged AS (
    SELECT *, passage IS NOT NULL AND doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY passage) AS is_copy
    FROM windows
), covered AS (
    SELECT *, bool_or(is_copy) OVER (PARTITION BY doc ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT worded.doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM worded LEFT JOIN covered USING (doc)
GROUP BY doc, worded.doc_id
