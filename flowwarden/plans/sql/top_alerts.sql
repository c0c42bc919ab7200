-- uses: routed_alerts as routed
SELECT
    list_name, row_number() OVER (PARTITION BY list_name ORDER BY threat_score DESC, alert_id)::INT AS alert_rank,
    alert_id, threat_score, CASE true_label WHEN 1 THEN 'malicious' WHEN 0 THEN 'benign' END AS true_class, explanation
FROM routed, (VALUES ('all'), ('review')) AS lists(list_name)
WHERE threat_score IS NOT NULL AND (list_name = 'all' OR routing_decision = 'human_review')
QUALIFY alert_rank <= 3
