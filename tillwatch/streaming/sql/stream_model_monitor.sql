SELECT model_name, scored_at::DATE AS score_date,
       count(*) AS n_logged,
       count(*) FILTER (score IS NULL) AS n_failed,
       count(score) FILTER (coalesce(is_fraud, -1) NOT IN (0, 1)) AS n_unlabelled,
       count(*) FILTER (is_fraud = 0 AND score <= 0.5) AS tn,
       count(*) FILTER (is_fraud = 0 AND score > 0.5) AS fp,
       count(*) FILTER (is_fraud = 1 AND score <= 0.5) AS fn,
       count(*) FILTER (is_fraud = 1 AND score > 0.5) AS tp,
       tp / greatest(tp + fp, 1) AS "precision",
       tp / greatest(tp + fn, 1) AS recall
FROM score_log LEFT JOIN fraud_test USING (row_id)
GROUP BY model_name, score_date
