"""Batch-score labelled or unlabelled CSV files, recording a status for every line."""

from pyspark.sql import functions as F

from tillwatch.columns import LABEL, MODEL_INPUTS
from tillwatch.models.packaged import FraudModel
from tillwatch.session import materialize
from tillwatch.sources.delivery import Delivery
from tillwatch.sources.warehouse import WriteTransaction

_PREDICTOR_COLUMNS = tuple(name for name in MODEL_INPUTS if name != LABEL)


def score_csv_batch(tx: WriteTransaction, batch: Delivery, model: FraudModel) -> None:
    """Score a batch and overwrite ``file_scores`` (one row per data line) and ``unscored_lines``.

    A line's ``status`` is either 'scored' or the reason ingestion would reject it; the label is
    neither required nor validated. ``unscored_lines`` stores the raw text of rejected lines.
    """
    validated_df = batch.judge({"txn_id": "txn_id"}, _PREDICTOR_COLUMNS)
    is_rejected = F.col("reason").isNotNull()
    validated_df = validated_df.withColumn(
        "line_text", F.when(is_rejected, F.col("line_text"))
    )
    validated_df = materialize(validated_df.withColumnRenamed("file_row_no", "row_no"))

    rejected_df = validated_df.filter(is_rejected).select(
        "file_name", "row_no", "reason", "line_text"
    )
    scored_df = model.predict(validated_df.filter(~is_rejected)).select(
        "file_name",
        "row_no",
        F.lit("scored").alias("status"),
        "txn_id",
        F.lit(model.ensemble.name).alias("model_name"),
        "score",
        "prediction",
    )
    unscored_df = rejected_df.selectExpr("file_name", "row_no", "reason AS status")
    tx.replace(
        "file_scores", scored_df.unionByName(unscored_df, allowMissingColumns=True)
    )
    tx.replace("unscored_lines", rejected_df)
