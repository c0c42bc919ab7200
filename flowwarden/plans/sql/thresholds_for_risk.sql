-- uses: rated_alerts as rated
WITH bands AS (
    SELECT
        'auto_escalate' AS routing_decision, threat_score,
        count(*) OVER above AS decided, sum(1 - true_label) OVER above AS wrong
    FROM rated
    WHERE threat_score > 0.5
    WINDOW above AS (ORDER BY threat_score DESC)
    UNION ALL
    SELECT 'auto_close', threat_score, count(*) OVER below, sum(true_label) OVER below
    FROM rated
    WHERE threat_score <= 0.5
    WINDOW below AS (ORDER BY threat_score)
)
SELECT
    routing_decision, arg_max(threat_score, decided) AS threshold, coalesce(max(decided), 0) AS decided_alerts,
    coalesce(arg_max(wrong, decided), 0)::BIGINT AS wrong_alerts
FROM (VALUES ('auto_escalate'), ('auto_close')) AS routes(routing_decision)
LEFT JOIN (SELECT * FROM bands WHERE 100 * wrong <= decided) USING (routing_decision)
GROUP BY routing_decision
