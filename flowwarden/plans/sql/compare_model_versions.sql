-- uses: samples_per_model as to_score, scored_rows as scored
WITH ranked AS (
    SELECT
        model_id, true_label,
        rank() OVER (PARTITION BY model_id ORDER BY threat_score)
            + (count(*) OVER (PARTITION BY model_id, threat_score) - 1) / 2 AS mid_rank
    FROM scored
),
areas AS (
    SELECT
        model_id, (sum(mid_rank * true_label) - sum(true_label) * (sum(true_label) + 1) / 2)
            / nullif(sum(true_label) * sum(1 - true_label), 0) AS roc_auc
    FROM ranked
    GROUP BY model_id
)
SELECT
    model_id, model_version,
    coalesce(avg((true_label = predicted_label)::INT), 0) AS accuracy,
    coalesce(avg(true_label) FILTER (predicted_label = 1), 0) AS precision_malicious,
    coalesce(avg(predicted_label) FILTER (true_label = 1), 0) AS recall_malicious,
    coalesce(2 * sum(true_label * predicted_label) / nullif(sum(true_label + predicted_label), 0), 0) AS f1_malicious,
    roc_auc,
    count(*) FILTER (routing_decision = 'human_review') AS review_rows,
    count(*) FILTER (routing_decision <> current_route) AS rerouted_rows
FROM deployed_models
LEFT JOIN areas USING (model_id)
LEFT JOIN scored USING (model_id)
LEFT JOIN (SELECT sample_id, routing_decision AS current_route FROM scored WHERE recency = 1) USING (sample_id)
GROUP BY model_id, model_version, roc_auc
