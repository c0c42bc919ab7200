-- uses: judged_alerts as judged
WITH failing AS (
    SELECT
        date_trunc('hour', alert_ts) + to_hours(ahead) AS window_end, count(*) AS malicious_alerts,
        count(*) FILTER (predicted_label = 1) AS detected_alerts, avg(predicted_label) AS recall_malicious
    FROM judged, range(1, 25) AS hours(ahead)
    WHERE true_label = 1
    GROUP BY window_end
    HAVING recall_malicious < 0.75
)
SELECT * FROM failing WHERE window_end - INTERVAL 1 HOUR NOT IN (SELECT window_end FROM failing)
