-- uses: routed_alerts as routed, rated_alerts as rated
WITH ranked AS (
    SELECT
        true_label,
        rank() OVER (ORDER BY threat_score)
            + (count(*) OVER (PARTITION BY threat_score) - 1) / 2 AS mid_rank
    FROM rated
),
areas AS (
    SELECT
        (sum(mid_rank * true_label) - sum(true_label) * (sum(true_label) + 1) / 2)
            / nullif(sum(true_label) * sum(1 - true_label), 0) AS roc_auc
    FROM ranked
)
SELECT
    count(*) AS judged_alerts,
    coalesce(avg((true_label = predicted_label)::INT), 0) AS accuracy,
    coalesce(avg(true_label) FILTER (predicted_label = 1), 0) AS precision_malicious,
    coalesce(avg(predicted_label) FILTER (true_label = 1), 0) AS recall_malicious,
    coalesce(2 * sum(true_label * predicted_label) / nullif(sum(true_label + predicted_label), 0), 0) AS f1_malicious,
    (SELECT count(*) FROM rated) AS scored_alerts,
    (SELECT roc_auc FROM areas) AS roc_auc
FROM routed
WHERE true_label IS NOT NULL AND predicted_label IS NOT NULL
