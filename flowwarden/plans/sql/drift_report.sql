-- uses: drifted_samples as to_score, scored_rows as scored
SELECT
    period, drift_level,
    coalesce(avg((true_label = predicted_label)::INT), 0) AS accuracy,
    coalesce(avg(predicted_label) FILTER (true_label = 1), 0) AS recall_malicious,
    coalesce(avg(true_label) FILTER (predicted_label = 1), 0) AS precision_malicious,
    coalesce(2 * sum(true_label * predicted_label) / nullif(sum(true_label + predicted_label), 0), 0) AS f1_malicious,
    recall_malicious < 0.7495::DOUBLE AS retrain_trigger
FROM drift_periods LEFT JOIN scored USING (period)
GROUP BY period, drift_level
