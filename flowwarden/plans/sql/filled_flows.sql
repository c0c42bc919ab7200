-- uses: flow_features, deployed_models
-- Raw flows as the current model sees them.
SELECT f.* REPLACE ([coalesce(x[i], fill_values[i]) FOR i IN range(1, 20)] AS x), model_id, model_version
FROM flow_features f, deployed_models
WHERE recency = 1
