-- uses: filled_flows, sample_features
SELECT
    flow_id, label, copies, matched_sample_id,
    CASE WHEN matched_sample_id IS NULL THEN 'insert' ELSE 'skip' END AS merge_action
FROM (SELECT x, label, min(flow_id) AS flow_id, count(*) AS copies FROM filled_flows GROUP BY ALL)
LEFT JOIN (SELECT x, label, min(sample_id) AS matched_sample_id FROM sample_features GROUP BY ALL) USING (x, label)
