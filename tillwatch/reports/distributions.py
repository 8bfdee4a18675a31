"""Feature drift and correlation reports."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.columns import LABEL, NUMERIC_FEATURES, TIME
from tillwatch.functions import clock
from tillwatch.functions.numbers import share
from tillwatch.operators.ordered import add_cumulative_sums
from tillwatch.operators.reshape import union_all
from tillwatch.session import materialize

DRIFT_BINS = 10

# Lower bound on a bin's share, which keeps the PSI log term finite for empty bins.
MIN_BIN_SHARE = 0.0001


def compute_drift(datasets_df: DataFrame) -> DataFrame:
    """Compute the train-to-holdout population stability index of amount, age, hour and category.

    Amount and age are binned at the exact training deciles. The decile boundaries are never
    computed: each value's bin is derived from the number of training values below it.
    """
    null_double = F.lit(None).cast("double")
    null_string = F.lit(None).cast("string")
    features = {
        "amt": (F.col("amt"), null_string),
        "age": (clock.age().cast("double"), null_string),
        "hour": (null_double, F.hour(TIME).cast("string")),
        "category": (null_double, F.col("category")),
    }
    entries = [
        F.struct(
            F.lit(name).alias("feature"), number.alias("number"), text.alias("text")
        )
        for name, (number, text) in features.items()
    ]
    value_counts_df = materialize(
        datasets_df.select("dataset", F.inline(F.array(*entries)))
        .groupBy("feature", "number", "text")
        .agg(
            F.expr("count_if(dataset = 'train') AS train_rows"),
            F.expr("count_if(dataset = 'test') AS test_rows"),
        )
    )
    totals_df = value_counts_df.groupBy("feature").agg(
        F.expr("sum(train_rows) AS all_train"),
        F.expr("sum(test_rows) AS all_test"),
        F.expr("sum(train_rows) FILTER (WHERE number IS NOT NULL) AS train_numbers"),
    )
    prefix_sums = {"train_below": F.col("train_rows")}
    ranked_df = add_cumulative_sums(
        value_counts_df, "number", groups=["feature"], before=prefix_sums
    )
    decile = f"least(({DRIFT_BINS} * train_below) DIV greatest(train_numbers, 1), {DRIFT_BINS - 1})"
    # Broadcast the totals, which have only one row for each of the four features.
    bins_df = (
        ranked_df.join(F.broadcast(totals_df), "feature")
        .groupBy(
            "feature", F.expr(f"IF(number IS NULL, text, string({decile})) AS bin")
        )
        .agg(
            share(F.sum("train_rows"), F.max("all_train")).alias("p"),
            share(F.sum("test_rows"), F.max("all_test")).alias("q"),
        )
    )
    p, q = (F.greatest(name, F.lit(MIN_BIN_SHARE)) for name in "pq")
    return bins_df.groupBy("feature").agg(
        F.count("*").alias("n_bins"),
        F.expr("max(abs(q - p)) AS largest_shift"),
        F.sum((q - p) * F.log(q / p)).alias("psi"),
    )


def compute_correlations(features_df: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of the numeric features and the label in one scan.

    Each pair uses the rows where both values are non-null, which MLlib's correlation matrix does
    not support. The correlation is null if either variable is constant on those rows.
    """
    pairs = list(combinations(sorted([*NUMERIC_FEATURES, LABEL]), 2))
    pairs_sql = ", ".join(
        f"named_struct('a', double({a}), 'b', double({b}))" for a, b in pairs
    )
    # Add an all-null row so that empty input still yields every pair. The aggregates ignore it.
    padded_df = union_all(
        [features_df, features_df.sparkSession.range(0, 1, numPartitions=1).select()]
    )
    pairs_df = padded_df.selectExpr(
        f"posexplode(array({pairs_sql})) AS (pair_no, pair)"
    ).selectExpr(
        "pair_no",
        "IF(pair.b IS NULL, NULL, pair.a) AS a",
        "IF(pair.a IS NULL, NULL, pair.b) AS b",
    )
    stats_df = pairs_df.groupBy("pair_no").agg(
        F.expr("count(a) AS n_rows"),
        F.expr("min(a) < max(a) AND min(b) < max(b) AS both_vary"),
        F.expr(
            "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)) AS correlation"
        ),
    )
    names_a, names_b = map(list, zip(*pairs))
    return stats_df.select(
        F.get(F.lit(names_a), "pair_no").alias("feature_a"),
        F.get(F.lit(names_b), "pair_no").alias("feature_b"),
        "n_rows",
        F.expr("IF(both_vary, correlation, NULL) AS correlation"),
    )
