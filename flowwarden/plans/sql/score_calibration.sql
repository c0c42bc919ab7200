-- uses: rated_alerts as rated
SELECT
    least(floor(threat_score * 10), 9)::INT AS score_bin, count(*) AS alert_count, avg(threat_score) AS mean_score,
    avg(true_label) AS malicious_share, avg((threat_score - true_label) ** 2) AS brier_score
FROM rated
GROUP BY ALL
