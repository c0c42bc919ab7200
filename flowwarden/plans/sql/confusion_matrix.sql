-- uses: routed_alerts as routed
SELECT true_label, predicted_label, count(alert_id) AS alert_count
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS pairs(true_label, predicted_label)
LEFT JOIN routed USING (true_label, predicted_label)
GROUP BY ALL
