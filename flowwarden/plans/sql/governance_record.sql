-- uses: routed_alerts as routed, report_findings, deployed_models
WITH latest AS (
    SELECT * FROM report_findings
    QUALIFY row_number() OVER (PARTITION BY kind ORDER BY written_at DESC, report_id DESC) = 1
),
counts AS (
    SELECT
        count(*) AS total_decisions_logged,
        count(*) FILTER (routing_decision = 'auto_escalate') AS auto_escalate,
        count(*) FILTER (routing_decision = 'auto_close') AS auto_close,
        count(*) FILTER (routing_decision = 'human_review') AS human_review,
        100 * human_review / nullif(count(*), 0) AS human_review_rate_pct
    FROM routed
)
SELECT
    (SELECT model_version FROM deployed_models WHERE recency = 1) AS model_version_hash, counts.*,
    r.evasion_rate_at_full_intensity, r.recall_at_10pct_poisoning, d.latest_period_checked, d.latest_recall,
    0.75::DOUBLE AS retrain_threshold, coalesce(d.latest_recall < 0.75, false) AS retrain_recommended
FROM counts
LEFT JOIN latest r ON r.kind = 'robustness'
LEFT JOIN latest d ON d.kind = 'drift'
