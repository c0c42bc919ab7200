-- Verdicts that decide an alert.
SELECT verdict_id, alert_id, decided_ts, (lower(trim(verdict, ' ')) = 'malicious')::INT AS verdict_label
FROM analyst_verdicts
WHERE lower(trim(verdict, ' ')) IN ('malicious', 'benign')
