"""Model evaluation: classification performance and misclassification cost.

A *case* is a row with a ``score`` and a label of 0 or 1. Fraud is the positive class.
"""
