WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc,
        string_agg(word, ' ') OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(n_words - 4, 1)
), sized AS (
    SELECT doc, shingle, count(*) OVER (PARTITION BY doc) AS size FROM shingles
), links AS (
    SELECT a.doc, b.doc AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc, b.doc, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc, doc AS other FROM worded
    UNION
    SELECT reached.doc, links.other FROM reached JOIN links ON reached.other = links.doc
)
SELECT own.doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc = own.doc) AS n_shingles,
    min(other.doc_id) AS component_id, count(*) AS component_size
FROM worded own JOIN reached USING (doc) JOIN worded other ON reached.other = other.doc
GROUP BY own.doc, own.doc_id
