-- uses: routed_alerts as routed, usable_verdicts
SELECT
    alert_id, routing_decision, verdict_id,
    CASE WHEN verdict_id IS NOT NULL THEN 'reviewed' WHEN automatic IS NULL THEN 'pending'
        ELSE 'automatic' END AS status,
    coalesce(verdict_label, automatic) AS final_label,
    coalesce(verdict_label <> automatic, false) AS overturned
FROM (
    SELECT *, CASE routing_decision WHEN 'auto_escalate' THEN 1 WHEN 'auto_close' THEN 0 END AS automatic FROM routed
) LEFT JOIN usable_verdicts USING (alert_id)
QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY decided_ts DESC, verdict_id DESC) = 1
