-- uses: judged_alerts as judged
WITH ranked AS (
    SELECT
        alert_day, true_label,
        rank() OVER (PARTITION BY alert_day ORDER BY threat_score)
            + (count(*) OVER (PARTITION BY alert_day, threat_score) - 1) / 2 AS mid_rank
    FROM judged
    WHERE threat_score IS NOT NULL
),
areas AS (
    SELECT
        alert_day, (sum(mid_rank * true_label) - sum(true_label) * (sum(true_label) + 1) / 2)
            / nullif(sum(true_label) * sum(1 - true_label), 0) AS roc_auc
    FROM ranked
    GROUP BY alert_day
)
SELECT
    alert_day, count(*) AS judged_alerts, count(*) FILTER (true_label = 1) AS malicious_alerts,
    coalesce(avg((true_label = predicted_label)::INT), 0) AS accuracy,
    coalesce(avg(true_label) FILTER (predicted_label = 1), 0) AS precision_malicious,
    coalesce(avg(predicted_label) FILTER (true_label = 1), 0) AS recall_malicious,
    coalesce(2 * sum(true_label * predicted_label) / nullif(sum(true_label + predicted_label), 0), 0) AS f1_malicious,
    roc_auc, malicious_alerts > 0 AND recall_malicious < 0.75 AS retrain_trigger
FROM judged LEFT JOIN areas USING (alert_day)
GROUP BY alert_day, roc_auc
