-- uses: flow_values
SELECT
    feature,
    (SELECT count(*) FROM flows) - count(raw_value) AS null_count,
    count(*) FILTER (isnan(raw_value)) AS nan_count,
    count(*) FILTER (isinf(raw_value)) AS infinite_count,
    count(value) AS finite_count, min(value) AS min_value, median(value) AS median_value, max(value) AS max_value
FROM feature_list LEFT JOIN flow_values USING (feature)
GROUP BY feature
