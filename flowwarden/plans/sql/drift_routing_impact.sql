-- uses: drifted_samples as to_score, scored_rows as scored
SELECT
    period, routing_decision, count(*) FILTER (label = 1) AS malicious_rows, count(*) FILTER (label = 0) AS benign_rows,
    count(*) FILTER (routing_decision <> first_route) AS newly_routed
FROM (SELECT period, unnest(['auto_escalate', 'auto_close', 'human_review']) AS routing_decision FROM drift_periods)
LEFT JOIN scored USING (period, routing_decision)
LEFT JOIN (SELECT sample_id, routing_decision AS first_route FROM scored WHERE period = 'Month 0') USING (sample_id)
GROUP BY ALL
