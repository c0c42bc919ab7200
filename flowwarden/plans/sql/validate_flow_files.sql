-- uses: capture_headers, capture_rows
SELECT
    file_id, len(missing_columns) = 0 AS accepted, missing_columns, count(line_no) AS data_lines,
    CASE WHEN accepted THEN count(*) FILTER (status = 'blank') END AS blank_lines,
    CASE WHEN accepted THEN count(*) FILTER (status = 'wrong_width') END AS wrong_width_lines,
    CASE WHEN accepted THEN count(*) FILTER (status = 'bad_number') END AS bad_number_lines,
    CASE WHEN accepted THEN count(*) FILTER (status = 'accepted') END AS accepted_lines
FROM capture_headers LEFT JOIN capture_rows USING (file_id)
GROUP BY file_id, missing_columns
