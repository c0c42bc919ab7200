-- uses: disguised_samples as to_score, scored_rows as scored
SELECT
    sample_id, arg_min(threat_score, pct) AS score_before, min(pct) FILTER (threat_score <= 0.5) AS intensity_pct,
    coalesce(arg_min(threat_score, pct) FILTER (threat_score <= 0.5), arg_max(threat_score, pct)) AS score_after
FROM scored
GROUP BY sample_id
HAVING score_before > 0.5
