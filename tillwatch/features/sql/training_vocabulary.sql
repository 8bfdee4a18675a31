-- One row with the training categories as a sorted list.
SELECT coalesce(list_sort(list_distinct(list(category))), []) AS vocabulary FROM fraud_train
