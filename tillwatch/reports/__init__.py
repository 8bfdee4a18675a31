"""Fraud analytics and data quality reports."""
