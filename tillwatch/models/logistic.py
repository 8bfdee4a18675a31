"""Logistic regression with interpretable coefficients."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillwatch.columns import LABEL, NUMERIC_FEATURES
from tillwatch.functions.labels import case_counts, is_labelled
from tillwatch.operators.reshape import create_literal_df

# L2 penalty: the loss is the mean log loss plus this value times the sum of squared weights.
REGULARIZATION_STRENGTH = 0.0005

_RESULT_SCHEMA = "term string, n_rows bigint, odds_ratio double"


def compute_odds_ratios(
    features: DataFrame, penalty: float = REGULARIZATION_STRENGTH
) -> DataFrame:
    """Return the fraud odds ratio for an increase of one standard deviation in each feature.

    The 'intercept' row gives the odds at the mean feature values. Only labelled rows with no
    missing features are used. The result is empty unless both classes are present.
    """
    train_df = features.filter(is_labelled()).dropna(subset=list(NUMERIC_FEATURES))
    moments = [
        F.expr(
            f"struct(avg({name}) AS mean, stddev_pop({name}) AS spread,"
            f" min({name}) < max({name}) AS varies) AS {name}"
        )
        for name in NUMERIC_FEATURES
    ]
    summary = train_df.agg(*case_counts(), *moments).first()
    if not 0 < summary.fraud_cases < summary.n_rows:
        return create_literal_df(features.sparkSession, [], _RESULT_SCHEMA)

    standardized = F.array(
        *[_standardize(name, summary[name]) for name in NUMERIC_FEATURES]
    )
    model = LogisticRegression(
        labelCol=LABEL,
        regParam=2 * penalty,
        standardization=False,
        tol=1e-15,
        maxIter=300,
    ).fit(train_df.select(LABEL, array_to_vector(standardized).alias("features")))
    weights = {
        **dict(zip(NUMERIC_FEATURES, model.coefficients)),
        "intercept": model.intercept,
    }
    terms = [
        (term, summary.n_rows, math.exp(weight)) for term, weight in weights.items()
    ]
    return create_literal_df(features.sparkSession, terms, _RESULT_SCHEMA)


def _standardize(name: str, moments: Row) -> Column:
    return (
        (F.col(name) - moments.mean) / moments.spread if moments.varies else F.lit(0.0)
    )
