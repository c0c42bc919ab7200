SELECT
    run_id, decision_id, strftime(logged_at_utc, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS logged_at_utc,
    CASE WHEN NOT isnan(threat_score) THEN threat_score END AS threat_score, predicted_label, true_label,
    nullif(explanation, '') AS explanation, nullif(routing_decision, '') AS routing_decision,
    nullif(model_version, '') AS model_version
FROM decision_history
