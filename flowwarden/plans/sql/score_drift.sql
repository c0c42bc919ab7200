-- uses: routed_alerts as routed
WITH used AS (
    SELECT alert_ts::DATE AS alert_day, threat_score, alert_day < min(alert_day) OVER () + 7 AS in_baseline
    FROM routed
    WHERE alert_ts IS NOT NULL AND threat_score IS NOT NULL
),
days AS (
    SELECT alert_day, count(*) AS alert_count, avg(threat_score) AS mean_score
    FROM used
    WHERE NOT in_baseline
    GROUP BY alert_day
),
gaps AS (
    SELECT
        days.*,
        sum((NOT in_baseline)::INT) OVER upto / alert_count
            - sum(in_baseline::INT) OVER upto / (SELECT count(*) FROM used WHERE in_baseline) AS gap
    FROM days JOIN used ON in_baseline OR used.alert_day = days.alert_day
    WINDOW upto AS (PARTITION BY days.alert_day ORDER BY threat_score)
)
SELECT alert_day, alert_count, mean_score, max(abs(gap)) AS ks_distance FROM gaps GROUP BY ALL
