-- uses: deployed_models
SELECT
    model_version, model_id, trained_at,
    CASE WHEN recency = 1 THEN 'current' WHEN recency > 1 THEN 'retired' ELSE 'unknown' END AS status,
    count(DISTINCT (run_id, decision_id)) FILTER (run_id IS NOT NULL) AS decision_count,
    count(DISTINCT run_id) AS run_count, min(logged_at_utc) AS first_logged, max(logged_at_utc) AS last_logged
FROM deployed_models FULL JOIN decision_history USING (model_version)
WHERE model_version IS NOT NULL
GROUP BY ALL
