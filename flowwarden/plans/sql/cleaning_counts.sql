-- uses: flow_features, clean_flows
SELECT
    rows_read, infinite_values, missing_values, rows_with_missing, rows_read - rows_kept AS duplicates_removed,
    rows_kept, benign_kept, malicious_kept
FROM (
    SELECT
        count(*) AS rows_read,
        coalesce(sum(len([v FOR v IN raw IF isinf(v)])), 0)::BIGINT AS infinite_values,
        coalesce(sum(19 - list_count(x)), 0)::BIGINT AS missing_values,
        count(*) FILTER (list_count(x) < 19) AS rows_with_missing
    FROM flow_features
), (
    SELECT
        count(*) AS rows_kept, count(*) FILTER (label = 0) AS benign_kept, count(*) FILTER (label = 1) AS malicious_kept
    FROM clean_flows
)
