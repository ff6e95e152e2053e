WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM (
        SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 4], ' ')
            FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
        FROM texts WHERE len(words) > 0)
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, min(other) AS class_id,
       (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links,
       doc_id = min(other) AS kept
FROM reached GROUP BY doc_id
