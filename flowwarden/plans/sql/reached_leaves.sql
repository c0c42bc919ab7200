-- uses: tree_nodes
-- The leaf of each tree that each distinct `model_id` and `x` of the relation `to_score` reaches.
WITH RECURSIVE
inputs AS MATERIALIZED (SELECT row_number() OVER () AS input_no, * FROM (SELECT DISTINCT model_id, x FROM to_score)),
walk AS (
    SELECT input_no, tree_id, 0 AS node_no FROM inputs JOIN forest_trees USING (model_id)
    UNION ALL
    SELECT input_no, tree_id, CASE WHEN x[position] <= threshold THEN left_child ELSE right_child END
    FROM walk JOIN tree_nodes USING (tree_id, node_no) JOIN inputs USING (input_no)
    WHERE feature IS NOT NULL
),
ends AS (
    SELECT input_no, list({tree_id: tree_id, node_no: node_no}) AS leaves, sum(p_malicious) / count(*) AS threat_score
    FROM walk JOIN tree_nodes USING (tree_id, node_no)
    WHERE feature IS NULL
    GROUP BY input_no
)
SELECT model_id, x, leaves, threat_score FROM inputs JOIN ends USING (input_no)
