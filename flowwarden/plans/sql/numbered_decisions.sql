-- uses: routed_alerts as routed, deployed_models
-- The decision log without the time of the run.
SELECT
    row_number() OVER (ORDER BY alert_id) AS decision_id, alert_id, threat_score, predicted_label, true_label,
    explanation, routing_decision, model_version
FROM routed, deployed_models
WHERE recency = 1
