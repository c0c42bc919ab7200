-- uses: valid_reports
-- One row per period of a stored drift report.
SELECT
    report_id, run_id, generate_subscripts(periods, 1)::INT AS period_no, unnest(periods) AS entry,
    len(periods) AS period_count
FROM valid_reports
WHERE kind = 'drift'
