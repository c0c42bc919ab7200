SELECT
    label, count(*) AS class_rows, count(*) / sum(count(*)) OVER () AS share,
    sum(count(*)) OVER () / (count(*) * count(*) OVER ()) AS class_weight
FROM labeled_flows
GROUP BY label
