-- uses: capture_headers
-- The lines after each header, with their required fields and what becomes of them.
SELECT
    file_id, line_no, [fields[list_position(names, name)] FOR name IN required] AS picked,
    CASE
        WHEN len(missing_columns) > 0 THEN 'rejected_file'
        WHEN line = '' THEN 'blank'
        WHEN len(fields) <> len(names) THEN 'wrong_width'
        WHEN NOT list_bool_and([
            regexp_full_match(lower(field), '|nan|[+-]?(inf|infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?)')
            FOR field IN picked[1:19]
        ]) THEN 'bad_number'
        ELSE 'accepted'
    END AS status
FROM (SELECT *, string_split(line, ',') AS fields FROM flow_csv_lines) JOIN capture_headers USING (file_id)
WHERE line_no > header_no
