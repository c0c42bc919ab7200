-- uses: filled_flows, disguise_goals
-- Raw attacks unchanged (intensity 0) and at each tested intensity.
SELECT
    flow_id, raw_label, label, model_id, step / 4 AS intensity,
    [coalesce(x[i] * (1 - step / 4) + goal[i] * (step / 4), x[i]) FOR i IN range(1, 20)] AS x
FROM filled_flows JOIN disguise_goals USING (model_id), range(5) AS steps(step)
WHERE label = 1
