-- uses: compare_model_versions as quality, retrain_triggers as triggers
WITH terms AS (
    SELECT
        model_id, left(sha256(artifact), 16) AS model_version, trained_at, deployed_at,
        lead(deployed_at) OVER (ORDER BY deployed_at, model_id) AS retired_at
    FROM model_registry
),
service AS (
    SELECT
        terms.*, count(DISTINCT report_id) AS drift_reports, count(period_no) AS trigger_count,
        min(written_at) FILTER (period_no IS NOT NULL) AS first_trigger_at,
        max(written_at) FILTER (period_no IS NOT NULL) AS last_trigger_at
    FROM terms
    LEFT JOIN valid_reports
        ON kind = 'drift' AND deployed_at <= written_at AND coalesce(written_at < retired_at, true)
    LEFT JOIN triggers USING (report_id)
    GROUP BY ALL
),
decisions AS (
    SELECT
        model_id, count(DISTINCT (run_id, decision_id)) AS made,
        count(DISTINCT (run_id, decision_id)) FILTER (logged_at_utc > first_trigger_at) AS made_afterwards
    FROM service JOIN decision_history USING (model_version)
    GROUP BY model_id
)
SELECT
    model_id, model_version, trained_at, deployed_at, retired_at,
    accuracy, precision_malicious, recall_malicious, f1_malicious, roc_auc,
    drift_reports, trigger_count, first_trigger_at, last_trigger_at,
    coalesce(made, 0) AS decision_count, coalesce(made_afterwards, 0) AS decisions_after_trigger
FROM service JOIN quality USING (model_id, model_version) LEFT JOIN decisions USING (model_id)
