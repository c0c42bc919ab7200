WITH decisions AS (SELECT DISTINCT * FROM decision_history)
SELECT run_id, routing_decision, count(*) AS decision_count, run_decisions, human_review_rate_pct
FROM decisions JOIN (
    SELECT
        run_id, count(*) AS run_decisions,
        100 * count(*) FILTER (routing_decision = 'human_review') / count(*) AS human_review_rate_pct
    FROM decisions
    GROUP BY run_id
) USING (run_id)
WHERE routing_decision IS NOT NULL
GROUP BY ALL
