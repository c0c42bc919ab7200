-- uses: filled_flows as to_score, reached_leaves
SELECT
    tree_id, node_no AS leaf_no, p_malicious, count(label) AS flow_count,
    count(*) FILTER (label = 1) AS malicious_flows, avg(label) AS observed_share
FROM tree_nodes
LEFT JOIN (
    SELECT label, unnest(leaves, recursive := true) FROM to_score JOIN reached_leaves USING (model_id, x)
) USING (tree_id, node_no)
WHERE feature IS NULL AND model_id = (SELECT model_id FROM deployed_models WHERE recency = 1)
GROUP BY ALL
