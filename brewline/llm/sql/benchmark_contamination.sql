WITH split AS (
    SELECT doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), windows AS (
    SELECT item_id, least(len(words), 13) AS width,
           unnest([array_to_string(words[i:i + 12], ' ') FOR i IN generate_series(1, greatest(len(words) - 12, 1))]) AS phrase
    FROM split WHERE item_id IS NOT NULL AND len(words) > 0
), runs AS (
    SELECT doc_id, width, unnest(generate_series(1, len(words) - width + 1)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN generate_series(1, len(words) - width + 1)]) AS phrase
    FROM split, (SELECT DISTINCT width FROM windows) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS word FROM runs JOIN windows USING (width, phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
