-- uses: filled_flows as to_score, scored_rows as scored
SELECT flow_id, threat_score AS rule_score, threat_score, true AS same_route FROM scored
