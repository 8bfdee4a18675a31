"""Model explainability: alert explanations, partial dependence and feature importance."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.columns import LABEL, NUMERIC_FEATURES, SEED
from tillwatch.evaluation.metrics import evaluate
from tillwatch.features.baseline import CategoryBaseline
from tillwatch.functions.labels import is_fraud, is_labelled
from tillwatch.models.packaged import FraudModel
from tillwatch.operators.ordered import add_row_index, add_cumulative_sums
from tillwatch.operators.reshape import create_literal_df, union_all
from tillwatch.session import materialize

REASONS_PER_ALERT = 3
NUM_PERMUTATIONS = 10

_UNPERMUTED = "none"


def explain_alerts(
    model: FraudModel, transactions: DataFrame, k: int = REASONS_PER_ALERT
) -> DataFrame:
    """Return the top ``k`` features by score contribution for each alert, without a shuffle."""
    ensemble = model.ensemble
    alerts = model.predict(transactions).filter("prediction = 1")
    contributions = alerts.select(
        "row_id", "score", ensemble.contributions(alerts).alias("credits")
    )
    ranked_sql = "array_sort(transform(credits, (c, i) -> struct(-c AS against, i AS feature_no)))"
    top_k = contributions.selectExpr(
        "*", f"posexplode(slice({ranked_sql}, 1, {k}).feature_no) AS (pos, i)"
    )
    return top_k.select(
        "row_id",
        F.expr("pos + 1 AS place"),
        F.get(F.lit(list(ensemble.feature_names)), "i").alias("feature"),
        F.expr("credits[i] AS contribution"),
        "score",
    )


def compare_baselines(model: FraudModel, batch: DataFrame) -> DataFrame:
    """Compare predictions per category using the model's category means versus the batch's own."""
    fitted_scores = model.predict(batch).select(
        *batch.columns,
        F.expr("score AS fitted_score"),
        F.expr("prediction AS fitted_prediction"),
    )
    scored = FraudModel(model.ensemble, CategoryBaseline.fit(batch)).predict(
        fitted_scores
    )
    is_flipped = F.expr("prediction != fitted_prediction")
    return scored.groupBy("category").agg(
        F.count("*").alias("n_rows"),
        F.sum("fitted_prediction").alias("alerts_fitted"),
        F.sum("prediction").alias("alerts_batch"),
        F.count_if(is_flipped).alias("n_flipped"),
        F.count_if(is_flipped & is_fraud()).alias("frauds_flipped"),
        F.expr("avg(abs(fitted_score - score)) AS mean_score_gap"),
    )


def compute_partial_dependence(
    model: FraudModel, transactions: DataFrame, grid: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Return the mean score and alert count with all rows set to each point of an integer grid."""
    combinations = list(product(*grid.values()))
    grid_structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in zip(grid, combination)])
        for combination in combinations
    ]
    features = model.baseline.with_features(transactions).drop(*grid)
    expanded = features.select("*", F.inline(F.array(*grid_structs)))
    responses = (
        model.ensemble.predict(expanded)
        .groupBy(*grid)
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("score").alias("mean_score"),
            F.sum("prediction").alias("alerts"),
        )
    )
    schema = ", ".join(f"{name} int" for name in grid)
    grid_df = create_literal_df(transactions.sparkSession, combinations, schema)
    return grid_df.join(responses, list(grid), "left").fillna(0, ["n_rows", "alerts"])


def compute_permutation_importance(
    model: FraudModel,
    transactions: DataFrame,
    n_permutations: int = NUM_PERMUTATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Return the mean drop in ROC-AUC when each numeric feature is permuted.

    Each permutation orders the whole table by a seeded hash and assigns the values of the k-th row
    in that order to the k-th row by id. Every row is scored for every permutation.
    """
    features = model.baseline.with_features(transactions.filter(is_labelled()))
    base_df = materialize(
        features.select("row_id", LABEL, "category", *NUMERIC_FEATURES)
    )
    n_rows = base_df.count()

    permutations = add_cumulative_sums(
        base_df.withColumn(
            "shuffle_no", F.explode(F.lit(list(range(n_permutations))))
        ).select(
            "shuffle_no",
            F.xxhash64(F.lit(seed), "shuffle_no", "row_id").alias("draw"),
            F.struct(*NUMERIC_FEATURES).alias("lent"),
        ),
        "draw",
        groups=["shuffle_no"],
        before={"position": F.lit(1)},
        unique_keys=True,
    )

    def permute_feature(feature: str) -> Column:
        values = [
            f"lent.{name}" if name == feature else name for name in NUMERIC_FEATURES
        ]
        return F.struct(F.lit(feature).alias("feature"), *values)

    # Force a sort-merge join. Spark estimates both sides from the compressed size of ``base_df``,
    # ignoring the explode over permutations, and would otherwise broadcast one of them.
    joined = add_row_index(base_df, "row_id", "position").join(
        permutations.hint("merge"), "position"
    )
    variants = F.inline(F.array(*map(permute_feature, NUMERIC_FEATURES)))
    permuted = joined.select("shuffle_no", LABEL, "category", variants)
    scoring_df = union_all(
        [permuted, base_df.withColumn("feature", F.lit(_UNPERMUTED))]
    )
    metrics = evaluate(model.ensemble.predict(scoring_df), ["feature", "shuffle_no"])
    auc = dict(metrics.groupBy("feature").avg("roc_auc").collect())
    return create_literal_df(
        transactions.sparkSession,
        [
            (name, n_rows, auc.get(_UNPERMUTED), auc.get(name))
            for name in NUMERIC_FEATURES
        ],
        "feature string, n_rows bigint, baseline_auc double, shuffled_auc double",
    ).withColumn("auc_drop", F.expr("baseline_auc - shuffled_auc"))
