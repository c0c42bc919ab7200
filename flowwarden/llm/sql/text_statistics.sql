WITH split AS (
    SELECT
        doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT
        doc_id, unnest(generate_series(1, len(words) - 4)) AS start,
        unnest([array_to_string(words[i : i + 4], ' ') FOR i IN generate_series(1, len(words) - 4)]) AS phrase
    FROM split
), repeats AS (
    SELECT doc_id, count(DISTINCT word) AS repeated
    FROM (
        SELECT doc_id, unnest(range(start, start + 5)) AS word
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1))
    GROUP BY doc_id
)
SELECT
    doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
