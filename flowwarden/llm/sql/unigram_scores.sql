-- The end of a text is the token ' ', which no word can be. DuckDB has no CRC-32, so it is computed bit by bit.
WITH tokenized AS (
    SELECT
        doc_id,
        xor(4294967295, list_reduce(
            flatten([[(ascii(digit) >> place) & 1 FOR place IN range(8)] FOR digit IN string_split(doc_id::VARCHAR, '')]),
            lambda crc, one: xor(crc >> 1, 3988292384 * xor(crc & 1, one)),
            4294967295)) % 7 = 2 AS held_out,
        list_append(regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'), ' ') AS words
    FROM documents
), tokens AS (
    SELECT doc_id, held_out, unnest(words) AS token FROM tokenized
), counts AS (
    SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(uses), 0)::BIGINT AS train_tokens, count(*) AS distinct_tokens FROM counts
)
SELECT
    doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, train_tokens,
    sum(log10((coalesce(uses, 0) + 1) / (train_tokens + distinct_tokens + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
