"""Feature engineering for transaction data."""
