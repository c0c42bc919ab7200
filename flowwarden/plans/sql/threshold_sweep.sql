-- uses: routed_alerts as routed
SELECT
    low_pct::INT AS low_pct, high_pct::INT AS high_pct,
    count(*) FILTER (threat_score >= high_pct / 100) AS auto_escalated,
    count(*) FILTER (threat_score <= low_pct / 100) AS auto_closed,
    count(alert_id) - auto_escalated - auto_closed AS sent_to_human_review,
    count(*) FILTER (threat_score >= high_pct / 100 AND true_label = 0) AS false_escalations,
    count(*) FILTER (threat_score <= low_pct / 100 AND true_label = 1) AS missed_threats
FROM (SELECT * FROM range(5, 50, 5) AS lows(low_pct), range(55, 100, 5) AS highs(high_pct)) LEFT JOIN routed ON true
GROUP BY low_pct, high_pct
