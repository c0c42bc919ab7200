-- uses: sample_features, deployed_models
-- Each labeled flow once per stored model.
SELECT sample_id, label, x, model_id, recency FROM sample_features, deployed_models
