-- uses: routed_alerts as routed
-- Alerts with a time and both labels.
SELECT *, alert_ts::DATE AS alert_day
FROM routed
WHERE alert_ts IS NOT NULL AND true_label IS NOT NULL AND predicted_label IS NOT NULL
