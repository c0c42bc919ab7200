-- uses: routed_alerts as routed
-- Holds when alerts are delivered in the order of their `received_ts`, or all at once, and none from the future.
WITH dated AS (
    SELECT
        alert_ts::DATE AS alert_day, alert_day + INTERVAL 3 DAYS AS closes_at, received_ts,
        received_ts >= closes_at AS is_late, predicted_label, CASE WHEN NOT is_late THEN true_label END AS true_label
    FROM routed
)
SELECT
    alert_day, closes_at, coalesce((SELECT max(received_ts) FROM dated) >= closes_at, false) AS is_closed,
    count(*) FILTER (NOT is_late) AS on_time_alerts, count(*) FILTER (is_late) AS late_alerts,
    count(*) FILTER (alert_day IS NULL) AS undated_alerts,
    count(*) FILTER (true_label = 1 AND predicted_label = 1) AS true_positives,
    count(*) FILTER (true_label = 0 AND predicted_label = 1) AS false_positives,
    count(*) FILTER (true_label = 1 AND predicted_label = 0) AS false_negatives,
    count(*) FILTER (true_label = 0 AND predicted_label = 0) AS true_negatives,
    coalesce(avg((true_label = predicted_label)::INT), 0) AS accuracy,
    coalesce(avg(true_label) FILTER (predicted_label = 1), 0) AS precision_malicious,
    coalesce(avg(predicted_label) FILTER (true_label = 1), 0) AS recall_malicious,
    coalesce(2 * sum(true_label * predicted_label) / nullif(sum(true_label + predicted_label), 0), 0) AS f1_malicious,
    true_positives + false_negatives > 0 AND recall_malicious < 0.75 AS retrain_trigger
FROM dated
GROUP BY alert_day, closes_at
