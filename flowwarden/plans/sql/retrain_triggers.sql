-- uses: listed_periods
SELECT
    report_id, run_id, period_no, entry ->> 'period' AS period,
    (entry ->> 'recall_malicious')::DOUBLE AS recall_malicious,
    period_no = min(period_no) OVER (PARTITION BY report_id) AS is_first_trigger,
    period_no = period_count AS is_last_period
FROM listed_periods
WHERE recall_malicious < 0.75
