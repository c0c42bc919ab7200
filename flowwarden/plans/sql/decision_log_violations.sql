-- uses: deployed_models
WITH checked AS (
    SELECT
        run_id, decision_id, count(*) AS stored_rows,
        bool_or(routing_decision IS DISTINCT FROM CASE
            WHEN isnan(threat_score) THEN 'human_review'
            WHEN threat_score >= 0.75::DOUBLE THEN 'auto_escalate'
            WHEN threat_score <= 0.15::DOUBLE THEN 'auto_close'
            ELSE 'human_review'
        END) AS wrong_route,
        bool_or(explanation IS NULL OR regexp_full_match(explanation, ' *')) AS no_explanation,
        bool_or(model_version IS NULL OR model_version NOT IN (SELECT model_version FROM deployed_models))
            AS unknown_model,
        count(DISTINCT logged) < count(*) AS written_twice,
        count(DISTINCT logged) > 1 AS conflicting_rows
    FROM decision_history logged
    GROUP BY run_id, decision_id
)
SELECT run_id, decision_id, violation, stored_rows
FROM checked
UNPIVOT (applies FOR violation IN (wrong_route, no_explanation, unknown_model, written_twice, conflicting_rows))
WHERE applies
