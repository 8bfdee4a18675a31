WITH alerts AS (SELECT row_id, score FROM $saved_forest_scoring WHERE prediction = 1),
inputs AS (
    SELECT * FROM $model_inputs JOIN alerts USING (row_id)
    WHERE model_name = 'forest_2022' AND dataset = 'test' AND means = 'fitted'
),
credits AS (
    SELECT features, credited,
           sum(credit) / max(count(*) FILTER (node_no = 0)) OVER (PARTITION BY features) AS credit
    FROM $tree_paths
    GROUP BY features, credited
),
contributions AS (
    SELECT row_id, score, feature, feature_no, round(coalesce(credit, 0), 9) AS contribution
    FROM (
        SELECT *, unnest(feature_names) AS feature, unnest(range(len(features))) AS feature_no
        FROM inputs
    ) AS named
    LEFT JOIN credits
        ON credits.features IS NOT DISTINCT FROM named.features AND credited = feature_no
)
SELECT row_id,
       row_number() OVER (PARTITION BY row_id ORDER BY contribution DESC, feature_no)::INTEGER
           AS place,
       feature, contribution, score
FROM contributions
QUALIFY place <= 3
