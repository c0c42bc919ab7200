-- uses: capture_rows
-- Accepted lines with their features as the list `x`.
SELECT
    file_id, line_no, [try_cast(field AS DOUBLE) FOR field IN picked[1:19]] AS x,
    nullif(picked[20], '') AS raw_label, (picked[20] <> 'BENIGN')::INT AS label
FROM capture_rows
WHERE status = 'accepted'
