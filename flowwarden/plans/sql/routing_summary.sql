-- uses: routed_alerts as routed
SELECT
    count(*) AS total_alerts,
    count(*) FILTER (routing_decision = 'auto_escalate') AS auto_escalated,
    count(*) FILTER (routing_decision = 'auto_close') AS auto_closed,
    count(*) FILTER (routing_decision = 'human_review') AS sent_to_human_review,
    100 * sent_to_human_review / nullif(total_alerts, 0) AS pct_requiring_human_review,
    0.75::DOUBLE AS high_threshold, 0.15::DOUBLE AS low_threshold,
    avg(true_label) FILTER (routing_decision = 'auto_escalate') AS auto_escalate_accuracy,
    avg(1 - true_label) FILTER (routing_decision = 'auto_close') AS auto_close_accuracy
FROM routed
