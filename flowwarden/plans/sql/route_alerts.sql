-- uses: routed_alerts as routed
SELECT alert_id, true_label, predicted_label, threat_score, explanation, routing_decision FROM routed
