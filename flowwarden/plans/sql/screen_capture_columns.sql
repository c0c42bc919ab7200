-- uses: capture_headers
WITH bound AS (
    SELECT file_id, names, unnest(list_distinct(names)) AS column_name
    FROM capture_headers
    WHERE list_contains(names, 'Label')
),
read_fields AS (
    SELECT
        column_name, (fields[list_position(names, 'Label')] <> 'BENIGN')::INT AS is_malicious,
        fields[list_position(names, column_name)] AS field,
        regexp_full_match(lower(field), '|nan|[+-]?(inf|infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?)') AS is_valid,
        CASE WHEN is_valid AND isfinite(try_cast(field AS DOUBLE)) THEN field::DOUBLE END AS number
    FROM (SELECT file_id, string_split(line, ',') AS fields FROM flow_csv_lines) JOIN bound USING (file_id)
    WHERE len(fields) = len(names) AND fields <> names
),
rated AS (
    SELECT
        column_name, count(number) AS finite_values, count(*) FILTER (is_valid AND number IS NULL) AS missing_values,
        count(*) FILTER (NOT is_valid) AS invalid_values, sum(is_malicious) FILTER (number IS NOT NULL) AS attacks,
        (sum(mid_rank * is_malicious) FILTER (number IS NOT NULL) - attacks * (attacks + 1) / 2)
            / nullif(attacks * (finite_values - attacks), 0) AS roc_auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY column_name ORDER BY number NULLS LAST)
            + (count(*) OVER (PARTITION BY column_name, number) - 1) / 2 AS mid_rank
        FROM read_fields)
    GROUP BY column_name
)
SELECT
    column_name, file_count, coalesce(finite_values, 0) AS finite_values, coalesce(missing_values, 0) AS missing_values,
    coalesce(invalid_values, 0) AS invalid_values, roc_auc
FROM (SELECT column_name, count(*) AS file_count FROM bound GROUP BY column_name) LEFT JOIN rated USING (column_name)
WHERE column_name <> 'Label'
