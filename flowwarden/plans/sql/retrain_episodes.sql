-- uses: judged_alerts as judged
WITH failing AS (
    SELECT
        alert_day, count(*) AS attacks, count(*) FILTER (predicted_label = 0) AS missed, avg(predicted_label) AS recall
    FROM judged
    WHERE true_label = 1
    GROUP BY alert_day
    HAVING recall < 0.75
),
starts AS (SELECT alert_day AS first_day FROM failing WHERE alert_day - 1 NOT IN (SELECT alert_day FROM failing))
SELECT
    first_day, max(alert_day) AS last_day, count(*)::INT AS day_count, sum(attacks)::BIGINT AS malicious_alerts,
    sum(missed)::BIGINT AS missed_alerts, min(recall) AS lowest_recall
FROM failing ASOF JOIN starts ON alert_day >= first_day
GROUP BY first_day
