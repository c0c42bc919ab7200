-- uses: valid_reports
-- The headline findings of each valid report.
SELECT
    report_id, run_id, kind, written_at,
    CASE
        WHEN json_exists(doc, '$.evasion_attack_by_intensity')
            THEN doc ->> '$.evasion_attack_by_intensity[#-1].evasion_rate'
        ELSE doc ->> '$.evasion_attack.evasion_rate'
    END::DOUBLE AS evasion_rate_at_full_intensity,
    [
        (trial ->> 'recall_malicious')::DOUBLE
        FOR trial IN json_extract(doc, '$.poisoning_attack[*]')
        IF (trial ->> 'poison_fraction')::DOUBLE = 0.1::DOUBLE
    ][1] AS recall_at_10pct_poisoning,
    periods[-1] ->> 'period' AS latest_period_checked,
    (periods[-1] ->> 'recall_malicious')::DOUBLE AS latest_recall
FROM valid_reports
