WITH payments AS (SELECT * FROM $described_payments WHERE dataset != 'feed'),
numbers AS (
    SELECT dataset, unnest(['amt', 'age']) AS feature, unnest([amt, age]) AS number FROM payments
),
cuts AS (
    SELECT feature,
           list_transform(range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10]) AS deciles
    FROM (
        SELECT feature, list(number ORDER BY number) AS sorted
        FROM numbers
        WHERE dataset = 'train' AND number IS NOT NULL
        GROUP BY feature
    )
),
binned AS (
    SELECT dataset, feature,
           if(number IS NULL, NULL,
              coalesce(len(list_filter(deciles, lambda cut: cut < number)), 0)::VARCHAR) AS bin
    FROM numbers LEFT JOIN cuts USING (feature)
    UNION ALL
    SELECT dataset, unnest(['hour', 'category']), unnest([hour::VARCHAR, category]) FROM payments
),
shares AS (
    SELECT feature,
           count(*) FILTER (dataset = 'train') AS in_train,
           count(*) FILTER (dataset = 'test') AS in_test,
           in_train / greatest(sum(in_train) OVER (PARTITION BY feature), 1) AS p,
           in_test / greatest(sum(in_test) OVER (PARTITION BY feature), 1) AS q,
           greatest(p, 0.0001) AS raised_p,
           greatest(q, 0.0001) AS raised_q
    FROM binned
    GROUP BY feature, bin
)
SELECT feature,
       count(*) AS n_bins,
       max(abs(q - p)) AS largest_shift,
       sum((raised_q - raised_p) * ln(raised_q / raised_p)) AS psi
FROM shares
GROUP BY feature
