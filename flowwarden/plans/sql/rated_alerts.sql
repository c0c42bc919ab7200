-- uses: routed_alerts as routed
-- Alerts with a score and a true label.
SELECT * FROM routed WHERE threat_score IS NOT NULL AND true_label IS NOT NULL
