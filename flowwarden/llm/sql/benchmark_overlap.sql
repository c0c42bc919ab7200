WITH document_words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), item_words AS (
    SELECT CAST(item_id AS VARCHAR) AS item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), item_windows AS (
    SELECT DISTINCT item_id, least(13, len(words)) AS width, array_to_string(words[start : start + 12], ' ') AS phrase
    FROM (SELECT *, unnest(generate_series(1, greatest(1, len(words) - 12))) AS start FROM item_words)
    WHERE len(words) > 0
), document_windows AS (
    SELECT doc_id, width, unnest(generate_series(1, len(words) - width + 1)) AS start,
        unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN generate_series(1, len(words) - width + 1)]) AS phrase
    FROM document_words, (SELECT DISTINCT width FROM item_windows)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + width)) AS word
        FROM document_windows JOIN item_windows USING (width, phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM document_words LEFT JOIN hits USING (doc_id)
