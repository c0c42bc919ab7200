-- uses: routed_alerts as routed
SELECT
    row_number() OVER (ORDER BY threat_score DESC NULLS LAST, alert_id) AS queue_position,
    alert_id, threat_score, explanation
FROM routed
WHERE routing_decision = 'human_review'
