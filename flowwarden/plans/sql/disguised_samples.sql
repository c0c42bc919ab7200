-- uses: sample_features, disguise_goals
-- Labeled attacks at intensities 0%, 5%, ..., 100%.
SELECT
    sample_id, label, model_id, pct::INT AS pct,
    [coalesce(x[i] * (1 - pct / 100) + goal[i] * (pct / 100), x[i]) FOR i IN range(1, 20)] AS x
FROM sample_features, disguise_goals, range(0, 101, 5) AS intensities(pct)
WHERE label = 1
