-- uses: tree_nodes
WITH RECURSIVE
edges AS (
    SELECT
        tree_id, node_no AS parent, feature, threshold,
        unnest([left_child, right_child]) AS child, unnest([true, false]) AS goes_left
    FROM tree_nodes
    WHERE feature IS NOT NULL
),
leaves AS (SELECT model_id, tree_id, node_no AS leaf_no, p_malicious FROM tree_nodes WHERE feature IS NULL),
climb AS (
    SELECT leaf_no, e.* FROM leaves l JOIN edges e ON e.tree_id = l.tree_id AND e.child = l.leaf_no
    UNION ALL
    SELECT leaf_no, e.* FROM climb c JOIN edges e ON e.tree_id = c.tree_id AND e.child = c.parent
)
SELECT
    model_id, tree_id, leaf_no, feature,
    max(threshold) FILTER (NOT goes_left) AS lower_bound, min(threshold) FILTER (goes_left) AS upper_bound,
    sum(count(parent)) OVER (PARTITION BY tree_id, leaf_no)::INT AS depth, p_malicious
FROM leaves LEFT JOIN climb USING (tree_id, leaf_no)
GROUP BY model_id, tree_id, leaf_no, feature, p_malicious
