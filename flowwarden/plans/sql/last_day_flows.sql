-- uses: flow_features, deployed_models
-- The last 24 hours of flows as the current and as the previous model see them.
SELECT
    flow_id, label, model_id, model_version, recency, [coalesce(x[i], fill_values[i]) FOR i IN range(1, 20)] AS x
FROM flow_features, deployed_models
WHERE recency <= 2 AND flow_ts > (SELECT max(flow_ts) - INTERVAL 24 HOURS FROM flows)
