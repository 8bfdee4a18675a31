"""Streaming queries that process all available input and return their output table.

Each query takes a Spark session and a data directory. When rerun with the same ``warehouse``, a
query on the feed or the score log reads only new files and reuses the category means from its
first run.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.columns import MODEL_INPUTS
from tillwatch.features.baseline import CategoryBaseline
from tillwatch.models.ensemble import FOREST_MODEL_NAME
from tillwatch.models.packaged import FraudModel, read_ensemble
from tillwatch.models.releases import ReleaseHistory
from tillwatch.sources.tables import read_table, stream_table
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming import bursts, landing, monitors, profile, scoring

INBOX_BATCHES = 3


def stream_redelivery_filter(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest the feed into a typed table, deduplicating messages redelivered by the gateway."""
    warehouse = warehouse or Warehouse.scratch(spark, "messages")
    landing.ingest_messages(_read_feed(spark, data_dir), warehouse).awaitTermination()
    return warehouse.read("messages")


def stream_features(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute model features for live messages, using the same schema and means in every batch."""
    warehouse = warehouse or Warehouse.scratch(spark, "live-features")
    baseline = _load_or_fit_baseline(spark, data_dir, warehouse)
    scoring.derive_features(
        _read_feed(spark, data_dir), baseline, warehouse
    ).awaitTermination()
    return warehouse.read("live_features")


def stream_scoring(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the packaged forest model's score and prediction for each live message."""
    warehouse = warehouse or Warehouse.scratch(spark, "live-scores")
    forest = read_ensemble(spark, data_dir, FOREST_MODEL_NAME)
    model = FraudModel(forest, _load_or_fit_baseline(spark, data_dir, warehouse))
    scoring.score_messages(
        _read_feed(spark, data_dir), model, warehouse
    ).awaitTermination()
    return warehouse.read("live_scores")


def stream_release_scoring(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Score each live message with the model release that was active when it was received."""
    warehouse = warehouse or Warehouse.scratch(spark, "released-scores")
    history = ReleaseHistory.from_data_folder(spark, data_dir)
    scoring.score_by_release(
        _read_feed(spark, data_dir), history, warehouse
    ).awaitTermination()
    return warehouse.read("released_scores")


def stream_fraud_profile(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the live feed's fraud profile, retracting counts when a payment is corrected."""
    warehouse = warehouse or Warehouse.scratch(spark, "live-profile")
    profile.track_profile(_read_feed(spark, data_dir), warehouse).awaitTermination()
    return warehouse.read("live_profile")


def stream_hourly_spikes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate live traffic by hour and category: volume, spending spikes and late messages."""
    warehouse = warehouse or Warehouse.scratch(spark, "hourly-traffic")
    baseline = _load_or_fit_baseline(spark, data_dir, warehouse)
    monitors.track_hourly_traffic(
        _read_feed(spark, data_dir), baseline, warehouse
    ).awaitTermination()
    return warehouse.read("hourly_traffic")


def stream_card_night_bursts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Detect bursts of night-time payments per card in the live feed."""
    warehouse = warehouse or Warehouse.scratch(spark, "night-bursts")
    bursts.track_bursts(_read_feed(spark, data_dir), warehouse).awaitTermination()
    return warehouse.read("night_bursts").drop("night")


def stream_model_monitor(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute each scorer's daily confusion matrix and failure count from the score log stream."""
    warehouse = warehouse or Warehouse.scratch(spark, "scorer-days")
    score_log_df = stream_table(spark, data_dir, "score_log")
    holdout_df = read_table(spark, data_dir, "fraud_test")
    monitors.track_scorers(score_log_df, holdout_df, warehouse).awaitTermination()
    return monitors.build_scorer_report(warehouse)


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "txn_feed")


def _load_or_fit_baseline(
    spark: SparkSession, data_dir: str, warehouse: Warehouse
) -> CategoryBaseline:
    """Load the baseline, or fit and save it, so means and columns are stable across restarts."""
    snapshot = warehouse.snapshot()
    if snapshot.has("live_baseline"):
        return CategoryBaseline.from_table(snapshot.read("live_baseline"))
    baseline = CategoryBaseline.fit(read_table(spark, data_dir, "fraud_train"))
    warehouse.save("live_baseline", baseline.to_table())
    return baseline
