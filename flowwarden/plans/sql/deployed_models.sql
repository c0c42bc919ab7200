-- Stored models with their version hash; recency 1 is the current model.
SELECT
    model_id, trained_at, fill_values, left(sha256(artifact), 16) AS model_version,
    row_number() OVER (ORDER BY deployed_at DESC, model_id DESC) AS recency
FROM model_registry
