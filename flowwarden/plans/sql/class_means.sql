-- uses: sample_features, feature_importance, deployed_models
-- Each feature's rank in the current model and its mean per class.
SELECT
    model_id, position, importance_rank, feature, header_name, count(*) FILTER (label = 0) AS benign_rows,
    avg(x[position]) FILTER (label = 0) AS benign_mean, avg(x[position]) FILTER (label = 1) AS malicious_mean
FROM feature_importance JOIN deployed_models USING (model_id) JOIN feature_list USING (feature)
LEFT JOIN sample_features ON true
WHERE recency = 1
GROUP BY ALL
