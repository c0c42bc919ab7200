-- uses: routed_alerts as routed, merge_analyst_verdicts
SELECT
    routing_decision, count(*) AS alert_count, count(*) FILTER (status = 'reviewed') AS reviewed_alerts,
    avg((final_label = predicted_label)::INT) FILTER (status = 'reviewed') AS agreement,
    avg((final_label = true_label)::INT) FILTER (status = 'reviewed' AND predicted_label IS NOT NULL)
        AS analyst_accuracy,
    avg((predicted_label = true_label)::INT) FILTER (status = 'reviewed') AS model_accuracy
FROM routed JOIN merge_analyst_verdicts USING (alert_id, routing_decision)
GROUP BY routing_decision
