-- uses: judged_alerts as judged
SELECT
    alert_day,
    count(*) FILTER (true_label = 1 AND predicted_label = 1) AS true_positives,
    count(*) FILTER (true_label = 0 AND predicted_label = 1) AS false_positives,
    count(*) FILTER (true_label = 1 AND predicted_label = 0) AS false_negatives,
    count(*) FILTER (true_label = 0 AND predicted_label = 0) AS true_negatives,
    coalesce(avg((true_label = predicted_label)::INT), 0) AS accuracy,
    coalesce(avg(true_label) FILTER (predicted_label = 1), 0) AS precision_malicious,
    coalesce(avg(predicted_label) FILTER (true_label = 1), 0) AS recall_malicious,
    coalesce(2 * sum(true_label * predicted_label) / nullif(sum(true_label + predicted_label), 0), 0) AS f1_malicious,
    bool_or(true_label = 1) AND recall_malicious < 0.75 AS retrain_trigger
FROM judged
GROUP BY alert_day
