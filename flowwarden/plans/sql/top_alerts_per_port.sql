-- uses: routed_alerts as routed
SELECT
    destination_port,
    row_number() OVER (PARTITION BY destination_port ORDER BY threat_score DESC, alert_id)::INT AS alert_rank,
    alert_id, threat_score, explanation, count(*) OVER (PARTITION BY destination_port) AS port_alerts
FROM routed
WHERE threat_score IS NOT NULL AND destination_port IS NOT NULL
QUALIFY alert_rank <= 3
