WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, is_item, id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0),
placed AS (
    SELECT row, is_item, id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS first
    FROM texts),
ahead AS (
    SELECT *, list(word) OVER (PARTITION BY row ORDER BY first ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed),
runs AS (
    SELECT row, is_item, id, first, width, array_to_string(run[:width], ' ') AS phrase
    FROM ahead JOIN widths ON len(run) >= width AND (NOT is_item OR width = least(size, 10))),
hits AS (
    SELECT doc.row, item.id::VARCHAR AS item, unnest(range(doc.first, doc.first + doc.width)) AS position
    FROM runs doc JOIN runs item USING (phrase) WHERE item.is_item AND NOT doc.is_item),
summary AS (
    SELECT row, count(DISTINCT position) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY row)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, summary.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN summary USING (row) WHERE NOT is_item
