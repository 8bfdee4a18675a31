"""Training, persistence, inference and explainability for fraud classifiers."""
