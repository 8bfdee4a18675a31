WITH firsts AS (
    SELECT *, last_value(is_fraud) OVER whole AS outcome
    FROM $typed_feed
    WINDOW whole AS (
        PARTITION BY txn_id ORDER BY received_at, msg_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
    QUALIFY row_number() OVER whole = 1
),
payments AS (
    SELECT * FROM firsts ASOF JOIN $served_releases AS served ON received_at >= in_service_from
),
cases AS (
    SELECT release_id AS segment, outcome AS is_fraud, score
    FROM $packaged_scores
    WHERE outcome IN (0, 1)
),
counts AS (
    SELECT release_id, model_name, count(*) AS n_decisions,
           count(*) FILTER (outcome IS DISTINCT FROM is_fraud) AS n_relabelled,
           count(*) - count(*) FILTER (outcome IN (0, 1)) AS n_unsettled
    FROM payments
    GROUP BY ALL
)
SELECT counts.*, coalesce(tn, 0) AS tn, coalesce(fp, 0) AS fp, coalesce(fn, 0) AS fn,
       coalesce(tp, 0) AS tp, coalesce("precision", 0) AS "precision",
       coalesce(recall, 0) AS recall, coalesce(f1, 0) AS f1, roc_auc
FROM counts LEFT JOIN $case_metrics AS measured ON segment = release_id
