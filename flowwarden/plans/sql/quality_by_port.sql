-- uses: filled_flows as to_score, scored_rows as scored
SELECT
    destination_port, count(*) AS flow_count,
    count(*) FILTER (true_label = 1 AND predicted_label = 1) AS true_positives,
    count(*) FILTER (true_label = 0 AND predicted_label = 1) AS false_positives,
    count(*) FILTER (true_label = 1 AND predicted_label = 0) AS false_negatives,
    count(*) FILTER (true_label = 0 AND predicted_label = 0) AS true_negatives,
    coalesce(avg(predicted_label) FILTER (true_label = 1), 0) AS recall_malicious,
    coalesce(avg(true_label) FILTER (predicted_label = 1), 0) AS precision_malicious,
    median(threat_score) AS median_score
FROM scored
GROUP BY destination_port
