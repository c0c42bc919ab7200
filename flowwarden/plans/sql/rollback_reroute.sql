-- uses: last_day_flows as to_score, scored_rows as scored
SELECT
    flow_id, now.threat_score AS current_score, back.threat_score AS rollback_score,
    now.routing_decision AS current_decision, back.routing_decision AS rollback_decision,
    now.routing_decision <> back.routing_decision AS changed, back.model_version
FROM scored now JOIN scored back USING (flow_id)
WHERE now.recency = 1 AND back.recency = 2
