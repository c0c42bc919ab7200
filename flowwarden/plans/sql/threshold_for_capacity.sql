-- uses: routed_alerts as routed
WITH used AS (SELECT received_ts::DATE AS received_day, * FROM routed WHERE threat_score IS NOT NULL),
candidates AS (
    SELECT received_day, threat_score AS low_threshold FROM used WHERE threat_score < 0.75
    UNION
    SELECT received_day, 0 FROM used
)
SELECT
    received_day, count(*) AS alert_count, count(*) // 20 AS capacity, low_threshold,
    count(*) FILTER (threat_score > low_threshold AND threat_score < 0.75) AS review_alerts,
    count(*) FILTER (threat_score <= low_threshold AND true_label = 1) AS missed_threats
FROM candidates JOIN used USING (received_day)
GROUP BY received_day, low_threshold
HAVING review_alerts <= capacity
QUALIFY low_threshold = min(low_threshold) OVER (PARTITION BY received_day)
