-- uses: routed_alerts as routed, deployed_models
SELECT
    (SELECT coalesce(max(run_id), 0) FROM decision_history) + dense_rank() OVER (ORDER BY received_ts::DATE) AS run_id,
    row_number() OVER (PARTITION BY received_ts::DATE ORDER BY alert_id) AS decision_id,
    received_ts::DATE AS log_day, alert_id, threat_score, routing_decision, model_version
FROM routed, deployed_models
WHERE recency = 1
