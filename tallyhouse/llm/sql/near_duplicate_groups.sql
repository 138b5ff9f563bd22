WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM texts
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words QUALIFY place <= greatest(n_words - 4, 1)
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY ALL),
common AS (
    SELECT own.doc_id, other.doc_id AS other_id, count(*) AS shared
    FROM shingles own JOIN shingles other USING (shingle)
    WHERE own.doc_id != other.doc_id GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT common.doc_id, other_id
    FROM common JOIN sizes own USING (doc_id) JOIN sizes other ON other.doc_id = other_id
    WHERE 100 * shared >= 75 * (own.size + other.size - shared)
),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
),
components AS (SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY ALL)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id,
    count(*) OVER (PARTITION BY component_id) AS component_size
FROM components LEFT JOIN sizes USING (doc_id)
