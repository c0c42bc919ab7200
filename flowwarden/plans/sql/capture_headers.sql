-- uses: feature_list
-- Each capture's header, and the required names that it lacks.
SELECT *, [name FOR name IN required IF NOT list_contains(names, name)] AS missing_columns
FROM (
    SELECT file_id, min(line_no) AS header_no, string_split(arg_min(line, line_no), ',') AS names
    FROM flow_csv_lines
    GROUP BY file_id
), (SELECT list_append(list(header_name ORDER BY position), 'Label') AS required FROM feature_list)
