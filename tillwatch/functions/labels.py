"""Predicates and aggregates on the fraud label."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.columns import LABEL


def is_fraud() -> Column:
    """Return whether the transaction is labelled as fraudulent."""
    return F.expr(f"{LABEL} = 1")


def is_legit() -> Column:
    """Return whether the transaction is labelled as legitimate."""
    return F.expr(f"{LABEL} = 0")


def is_labelled() -> Column:
    """Return whether the transaction is labelled as either fraudulent or legitimate."""
    return F.expr(f"{LABEL} IN (0, 1)")


def case_counts() -> list[Column]:
    """Return the ``n_rows`` and ``fraud_cases`` aggregate expressions."""
    return [F.count("*").alias("n_rows"), F.count_if(is_fraud()).alias("fraud_cases")]


def fraud_rate() -> Column:
    """Return ``fraud_cases`` divided by ``n_rows``."""
    return F.expr("fraud_cases / n_rows")
