WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
),
terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
),
counts AS (SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE NOT is_item GROUP BY ALL),
postings AS (
    SELECT *,
        count(*) OVER (PARTITION BY term) AS holders,
        sum(tf) OVER (PARTITION BY doc_id) AS doc_terms,
        sum(tf) OVER () AS all_terms,
        (SELECT count(DISTINCT doc_id) FROM counts) AS all_docs
    FROM counts
),
scores AS (
    SELECT id AS item_id, doc_id, sum(
        floor(1000 * ln((2 * all_docs + 2) / (2 * holders + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * doc_terms * all_docs // all_terms)))
    )::BIGINT AS score
    FROM (SELECT DISTINCT id, term FROM terms WHERE is_item) JOIN postings USING (term)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER
    AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
