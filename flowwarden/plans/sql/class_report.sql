-- uses: routed_alerts as routed
WITH used AS (SELECT * FROM routed WHERE true_label IS NOT NULL AND predicted_label IS NOT NULL),
classes AS (
    SELECT
        report_row,
        coalesce(avg((true_label = label)::INT) FILTER (predicted_label = label), 0) AS precision_score,
        coalesce(avg((predicted_label = label)::INT) FILTER (true_label = label), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
        count(*) FILTER (true_label = label) AS support
    FROM (VALUES ('benign', 0), ('malicious', 1)) AS names(report_row, label) LEFT JOIN used ON true
    GROUP BY report_row
)
SELECT * FROM classes
UNION ALL
SELECT 'accuracy', NULL, NULL, coalesce(avg((true_label = predicted_label)::INT), 0), count(*) FROM used
UNION ALL
SELECT 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT FROM classes
UNION ALL
SELECT
    'weighted avg',
    coalesce(sum(precision_score * support) / nullif(sum(support), 0), 0),
    coalesce(sum(recall_score * support) / nullif(sum(support), 0), 0),
    coalesce(sum(f1_score * support) / nullif(sum(support), 0), 0),
    sum(support)::BIGINT
FROM classes
