-- Every leaf of the saved model, with the splits on the way to it and the share of the cover that each lets by.
WITH RECURSIVE nodes AS (SELECT tree_id, unnest(nodes, recursive := true) FROM model_trees),
walk AS (
    SELECT tree_id, node, []::STRUCT(feature VARCHAR, threshold DOUBLE, is_left BOOLEAN, share DOUBLE)[] AS path
    FROM nodes
    WHERE node = 0
    UNION ALL
    SELECT walk.tree_id, child.node, list_append(path, {
        feature: parent.feature,
        threshold: parent.threshold,
        is_left: child.node = parent.left_node,
        share: child.cover / parent.cover
    })
    FROM walk
    JOIN nodes AS parent USING (tree_id, node)
    JOIN nodes AS child ON child.tree_id = walk.tree_id AND child.node IN (parent.left_node, parent.right_node)
)
SELECT row_number() OVER (ORDER BY tree_id, node) AS leaf, leaf_value, path
FROM walk JOIN nodes USING (tree_id, node)
WHERE leaf_value IS NOT NULL
