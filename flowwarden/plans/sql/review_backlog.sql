-- uses: routed_alerts as routed, usable_verdicts
WITH reviews AS (
    SELECT
        alert_id, received_ts AS opened_ts,
        min(CASE WHEN decided_ts < received_ts THEN received_ts ELSE decided_ts END) AS closed_ts
    FROM routed LEFT JOIN usable_verdicts USING (alert_id)
    WHERE routing_decision = 'human_review'
    GROUP BY ALL
),
days AS (SELECT DISTINCT unnest([opened_ts::DATE, closed_ts::DATE]) AS review_day FROM reviews)
SELECT
    review_day,
    count(*) FILTER (opened_ts::DATE = review_day) AS opened,
    count(*) FILTER (closed_ts::DATE = review_day) AS closed,
    count(*) FILTER (opened_ts::DATE <= review_day AND coalesce(closed_ts::DATE > review_day, true)) AS open_at_end,
    median((epoch_us(closed_ts) - epoch_us(opened_ts)) / 1e6) FILTER (closed_ts::DATE = review_day)
        AS median_wait_seconds
FROM days, reviews
WHERE review_day IS NOT NULL
GROUP BY review_day
