-- The ten documents with the highest BM25 score for each benchmark item, found by scoring every document.
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT DISTINCT true, item_id, text FROM benchmark WHERE item_id IS NOT NULL
), counts AS (
    SELECT is_item, id, term, count(*) AS tf FROM (
        SELECT is_item, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts)
    GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, term, tf, sum(tf) OVER (PARTITION BY id) AS n, count(*) OVER (PARTITION BY term) AS df,
        count(DISTINCT id) OVER () AS documents, sum(tf) OVER () AS terms
    FROM counts WHERE NOT is_item
), scores AS (
    SELECT item.id AS item_id, doc_id, sum(
        item.tf * floor(1000 * ln((2 * documents + 2)::DOUBLE / (2 * df + 1)))::BIGINT
        * (1000000000 * p.tf // (1000 * p.tf + 8 * (25 + 75 * n * documents // terms))))::BIGINT AS score
    FROM counts item JOIN postings p USING (term) WHERE is_item GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
