-- uses: routed_alerts as routed, usable_verdicts
SELECT alert_id, threat_score, received_ts, explanation
FROM routed ANTI JOIN usable_verdicts USING (alert_id)
WHERE routing_decision = 'human_review'
