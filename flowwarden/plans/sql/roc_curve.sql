-- uses: rated_alerts as rated
SELECT DISTINCT
    threat_score AS cutoff,
    sum(true_label) OVER (ORDER BY threat_score DESC)::BIGINT AS true_positives,
    sum(1 - true_label) OVER (ORDER BY threat_score DESC)::BIGINT AS false_positives,
    true_positives / nullif(sum(true_label) OVER (), 0) AS true_positive_rate,
    false_positives / nullif(sum(1 - true_label) OVER (), 0) AS false_positive_rate,
    true_positives / (true_positives + false_positives) AS precision_malicious
FROM rated
