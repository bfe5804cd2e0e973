WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), patterns AS (
    SELECT DISTINCT id, size, words[first:first + size - 1] AS pattern
    FROM (SELECT *, least(13, len(words)) AS size FROM split WHERE side = 'item' AND size > 0),
        unnest(range(1, len(words) - size + 2)) AS firsts(first)
), windows AS (
    SELECT id, size, unnest(range(1, len(words) - size + 2)) AS first,
        unnest([words[n:n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS pattern
    FROM split, (SELECT DISTINCT size FROM patterns)
    WHERE side = 'document'
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (
        SELECT windows.id AS doc_id, patterns.id::VARCHAR AS item,
            unnest(range(first, first + windows.size)) AS word
        FROM windows JOIN patterns USING (pattern))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits ON id = doc_id
WHERE side = 'document'
