-- uses: filled_flows as to_score, scored_rows as scored
SELECT
    flow_id, true_label, predicted_label, threat_score,
    (19 - len([v FOR v IN raw IF isfinite(v)]))::INT AS filled_features
FROM scored
