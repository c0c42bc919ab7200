SELECT
    run_id, lag(decision_id, 1, 0) OVER (PARTITION BY run_id ORDER BY decision_id) + 1 AS first_missing,
    decision_id - 1 AS last_missing, decision_id - first_missing AS missing_count
FROM (SELECT DISTINCT run_id, decision_id FROM decision_history WHERE decision_id >= 1)
QUALIFY missing_count > 0
