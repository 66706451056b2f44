-- Every document scored for every benchmark item, with nothing skipped. For DuckDB.
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM (SELECT DISTINCT item_id, text FROM benchmark)
    UNION ALL
    SELECT false, doc_id, text FROM documents
),
terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
),
counts AS (SELECT is_item, id, term, count(*) AS tf FROM terms GROUP BY ALL),
postings AS (SELECT id AS doc_id, term, tf, sum(tf) OVER (PARTITION BY id) AS n FROM counts WHERE NOT is_item),
corpus AS (SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM postings),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, corpus
    GROUP BY term, n_documents
),
impacts AS (
    SELECT doc_id, term, 1000000000 * tf // (1000 * tf + 12 * (75 + 25 * n * n_documents // n_terms)) AS impact
    FROM postings, corpus
),
scores AS (
    SELECT id AS item_id, doc_id, sum(tf * weight * impact)::BIGINT AS score
    FROM counts JOIN weights USING (term) JOIN impacts USING (term)
    WHERE is_item
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
