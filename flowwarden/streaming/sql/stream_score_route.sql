-- uses: filled_flows as to_score, scored_rows as scored
SELECT flow_id, threat_score, predicted_label, true_label, routing_decision, model_version FROM scored
