-- uses: tree_nodes, feature_list
WITH impure AS (SELECT *, cover * p_malicious * (1 - p_malicious) AS impurity FROM tree_nodes),
gains AS (
    SELECT s.model_id, s.tree_id, s.feature, sum(s.impurity - l.impurity - r.impurity) AS gain
    FROM impure s
    JOIN impure l ON l.tree_id = s.tree_id AND l.node_no = s.left_child
    JOIN impure r ON r.tree_id = s.tree_id AND r.node_no = s.right_child
    GROUP BY ALL
),
gaining_trees AS (
    SELECT tree_id, sum(gain) AS tree_gain, count(*) OVER (PARTITION BY model_id) AS trees
    FROM gains
    GROUP BY model_id, tree_id
    HAVING sum(gain) > 1e-12
),
shares AS (
    SELECT model_id, feature, sum(gain / tree_gain / trees) AS share
    FROM gains JOIN gaining_trees USING (tree_id)
    GROUP BY ALL
)
SELECT
    model_id, feature, coalesce(share, 0) AS importance,
    row_number() OVER (PARTITION BY model_id ORDER BY round(importance, 12) DESC, position)::INT AS importance_rank,
    importance_rank <= 10 AS is_target
FROM (SELECT DISTINCT model_id, feature, position FROM forest_trees, feature_list)
LEFT JOIN shares USING (model_id, feature)
