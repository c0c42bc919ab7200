-- uses: reached_leaves
-- The rows of the relation `to_score` with their score, prediction and route.
SELECT
    to_score.*, label AS true_label, threat_score, (threat_score > 0.5)::INT AS predicted_label,
    CASE WHEN threat_score >= 0.75::DOUBLE THEN 'auto_escalate' WHEN threat_score <= 0.15::DOUBLE THEN 'auto_close'
        ELSE 'human_review' END AS routing_decision
FROM to_score JOIN reached_leaves USING (model_id, x)
