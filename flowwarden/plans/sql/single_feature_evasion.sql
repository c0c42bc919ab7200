-- uses: single_replacements as to_score, scored_rows as scored
SELECT
    feature,
    count(after.threat_score) AS malicious_samples_tested,
    count(*) FILTER (after.threat_score <= 0.5) AS samples_that_evaded,
    samples_that_evaded / nullif(malicious_samples_tested, 0) AS evasion_rate,
    avg(before.threat_score) AS avg_threat_score_before, avg(after.threat_score) AS avg_threat_score_after
FROM feature_list f
LEFT JOIN (SELECT * FROM scored WHERE position = 0 AND threat_score > 0.5) before ON true
LEFT JOIN scored after ON after.sample_id = before.sample_id AND after.position = f.position
GROUP BY feature
