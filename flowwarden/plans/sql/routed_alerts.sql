-- Each alert once, with NaN scores as null, and its route.
SELECT
    *,
    CASE WHEN threat_score >= 0.75::DOUBLE THEN 'auto_escalate' WHEN threat_score <= 0.15::DOUBLE THEN 'auto_close'
        ELSE 'human_review' END AS routing_decision
FROM (SELECT DISTINCT * REPLACE (CASE WHEN NOT isnan(threat_score) THEN threat_score END AS threat_score) FROM alerts)
