-- uses: filled_flows as to_score, scored_rows as scored
SELECT
    raw_label, count(*) AS flow_count, count(*) FILTER (threat_score > 0.5) AS flagged,
    flagged / flow_count AS flagged_share,
    count(*) FILTER (routing_decision = 'auto_escalate') AS auto_escalate,
    count(*) FILTER (routing_decision = 'auto_close') AS auto_close,
    count(*) FILTER (routing_decision = 'human_review') AS human_review,
    avg(threat_score) AS mean_score
FROM scored
GROUP BY raw_label
