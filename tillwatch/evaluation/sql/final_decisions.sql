-- Each scorer's last score for each holdout row.
SELECT *
FROM score_log JOIN fraud_test USING (row_id)
WHERE score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model_name, row_id ORDER BY scored_at DESC, score DESC) = 1
