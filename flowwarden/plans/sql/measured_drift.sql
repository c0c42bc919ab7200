-- uses: filled_flows as to_score, scored_rows as scored
SELECT
    date_trunc('week', flow_ts)::DATE AS week_start,
    count(*) AS flow_count, count(*) FILTER (true_label = 1) AS malicious_flows,
    coalesce(avg((true_label = predicted_label)::INT), 0) AS accuracy,
    coalesce(avg(true_label) FILTER (predicted_label = 1), 0) AS precision_malicious,
    coalesce(avg(predicted_label) FILTER (true_label = 1), 0) AS recall_malicious,
    coalesce(2 * sum(true_label * predicted_label) / nullif(sum(true_label + predicted_label), 0), 0) AS f1_malicious,
    malicious_flows > 0 AND recall_malicious < 0.75 AS retrain_trigger
FROM scored
WHERE flow_ts IS NOT NULL
GROUP BY week_start
