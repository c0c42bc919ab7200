SELECT
    raw_label, (raw_label <> 'BENIGN')::INT AS label, count(*) AS flow_count,
    count(*) / sum(count(*)) OVER () AS share
FROM flows
WHERE raw_label IS NOT NULL
GROUP BY raw_label
