SELECT is_fraud, total FROM $class_share WHERE dataset = 'train'
