-- The training rows with their features.
SELECT * FROM $payment_features WHERE dataset = 'train'
