-- uses: disguised_flows as to_score, scored_rows as scored
SELECT
    after.raw_label, after.intensity,
    count(after.threat_score) AS malicious_samples_tested,
    count(*) FILTER (after.threat_score <= 0.5) AS samples_that_evaded,
    samples_that_evaded / nullif(malicious_samples_tested, 0) AS evasion_rate,
    avg(before.threat_score) AS avg_threat_score_before, avg(after.threat_score) AS avg_threat_score_after
FROM scored before JOIN scored after USING (flow_id)
WHERE before.intensity = 0 AND before.threat_score > 0.5 AND after.intensity > 0
GROUP BY after.raw_label, after.intensity
