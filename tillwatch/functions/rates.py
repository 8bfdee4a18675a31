"""Classification metrics over the confusion matrix columns ``tn``, ``fp``, ``fn`` and ``tp``.

Metrics are computed for the fraud class only. MLlib's evaluators average over both classes by
default, which looks excellent for any model when 99% of transactions are legitimate.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.numbers import share

CONFUSION_CELLS = ("tn", "fp", "fn", "tp")

_METRIC_FRACTIONS = {
    "accuracy": ("tp + tn", "tn + fp + fn + tp"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
    "false_positive_rate": ("fp", "fp + tn"),
}


def metric_columns(*names: str) -> dict[str, Column]:
    """Return the named metrics as a mapping for ``withColumns``. Undefined metrics are 0."""
    return {name: share(*map(F.expr, _METRIC_FRACTIONS[name])) for name in names}


def combo_score() -> Column:
    """Return the mean of ``f1`` and ``roc_auc``, which is used to rank models."""
    return F.expr("(f1 + roc_auc) / 2")
