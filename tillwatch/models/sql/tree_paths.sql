-- Every node that each distinct list of features in the table "inputs" passes, with the feature
-- that led there and the change in value.
WITH RECURSIVE walk AS (
    SELECT features, root.*, -1 AS credited, 0::DOUBLE AS credit
    FROM (SELECT DISTINCT model_name, features FROM inputs)
    JOIN model_nodes AS root USING (model_name)
    WHERE root.node_no = 0
    UNION ALL
    SELECT features, child.*, walk.feature_no, child.node_value - walk.node_value
    FROM walk
    JOIN model_nodes AS child
        ON child.model_name = walk.model_name
        AND child.tree_no = walk.tree_no
        AND child.node_no = if(
            coalesce(features[walk.feature_no + 1] <= walk.threshold, walk.missing_left),
            walk.left_no, walk.right_no
        )
)
SELECT * FROM walk
