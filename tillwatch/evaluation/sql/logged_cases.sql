-- Every score given to a labelled holdout row.
SELECT *
FROM score_log JOIN $described_payments USING (row_id)
WHERE dataset = 'test' AND score IS NOT NULL AND is_fraud IN (0, 1)
