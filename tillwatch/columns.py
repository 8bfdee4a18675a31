"""Column names and settings shared by all jobs."""

TIME = "trans_date_trans_time"
LABEL = "is_fraud"
RATIO = "atm_to_cat_avg_ratio"

# Transaction columns used for profiling and modelling.
MODEL_INPUTS = ("amt", TIME, "category", "dob", LABEL)

# Numeric features in model input order. The one-hot category features follow them.
NUMERIC_FEATURES = ("amt", "age", "is_night", "is_weekend", RATIO)
CATEGORY_PREFIX = "category_"

# Table name for each dataset.
DATASET_TABLES = {"train": "fraud_train", "test": "fraud_test"}

# A fraud probability strictly above this raises an alert.
ALERT_THRESHOLD = 0.5

SEED = 42
