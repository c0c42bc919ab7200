-- uses: sample_features, disguise_goals
-- Labeled attacks unchanged (position 0) and with each feature in turn at its benign mean.
SELECT
    sample_id, label, model_id, position,
    [CASE WHEN i = position THEN coalesce(means[i], x[i]) ELSE x[i] END FOR i IN range(1, 20)] AS x
FROM sample_features, disguise_goals, range(20) AS positions(position)
WHERE label = 1
