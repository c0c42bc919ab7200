-- uses: sample_features, disguise_goals, drift_periods
-- All labeled flows in each period, the attacks moved by their staggered weights `w`.
SELECT
    sample_id, label, model_id, period,
    [coalesce(x[i] * (1 - w[i] * label) + goal[i] * (w[i] * label), x[i]) FOR i IN range(1, 20)] AS x
FROM sample_features, (
    SELECT *, [least(greatest(drift_level * 10 - (rank - 1), 0), 1) FOR rank IN ranks] AS w
    FROM disguise_goals, drift_periods
)
