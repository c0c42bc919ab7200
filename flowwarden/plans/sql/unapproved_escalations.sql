-- uses: routed_alerts as routed
SELECT
    alert_id, threat_score, received_ts, count(DISTINCT verdict_id) AS verdict_count,
    CASE
        WHEN bool_or(lower(trim(verdict, ' ')) = 'benign') THEN 'rejected'
        WHEN verdict_count > 0 THEN 'undecided'
        ELSE 'unreviewed'
    END AS status
FROM routed LEFT JOIN analyst_verdicts USING (alert_id)
WHERE routing_decision = 'auto_escalate'
GROUP BY alert_id, threat_score, received_ts
HAVING count(*) FILTER (lower(trim(verdict, ' ')) = 'malicious') = 0
