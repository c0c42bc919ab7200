-- uses: report_findings
WITH latest AS (
    SELECT * FROM report_findings
    QUALIFY row_number() OVER (PARTITION BY run_id, kind ORDER BY written_at DESC, report_id DESC) = 1
)
SELECT
    run_id, r.report_id AS robustness_report_id, d.report_id AS drift_report_id,
    r.evasion_rate_at_full_intensity, r.recall_at_10pct_poisoning, d.latest_period_checked, d.latest_recall,
    coalesce(d.latest_recall < 0.75, false) AS retrain_recommended
FROM (SELECT DISTINCT run_id FROM report_files)
LEFT JOIN (SELECT * FROM latest WHERE kind = 'robustness') r USING (run_id)
LEFT JOIN (SELECT * FROM latest WHERE kind = 'drift') d USING (run_id)
