-- uses: feature_list
-- One row per node; `position` is that of the tested feature.
SELECT n.*, position
FROM (
    SELECT model_id, tree_id, (generate_subscripts(nodes, 1) - 1)::INT AS node_no, unnest(nodes, recursive := true)
    FROM forest_trees
) n LEFT JOIN feature_list USING (feature)
