-- uses: listed_periods
SELECT
    report_id, run_id, period_no, entry ->> 'period' AS period, metric, (entry ->> metric)::DOUBLE AS metric_value,
    0.75::DOUBLE AS retrain_threshold
FROM listed_periods, (VALUES ('recall_malicious'), ('precision_malicious'), ('accuracy')) AS metrics(metric)
