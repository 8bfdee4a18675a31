"""Compute features and scores for live messages, using the same expressions as the batch jobs."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.columns import LABEL, RATIO
from tillwatch.features.baseline import CategoryBaseline
from tillwatch.models.packaged import ACTIVE_MODEL_KEY, FraudModel
from tillwatch.models.releases import ReleaseHistory
from tillwatch.sources.feed import with_parsed_times
from tillwatch.sources.warehouse import WriteTransaction, Warehouse
from tillwatch.streaming.runner import start_stream


def derive_features(
    feed_df: DataFrame,
    baseline: CategoryBaseline,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each message's features to ``live_features``. The baseline determines the schema."""

    def compute_features(messages: DataFrame) -> DataFrame:
        columns = ["msg_id", "amt", LABEL, "age", "is_night", "is_weekend", RATIO]
        features_df = baseline.with_features(with_parsed_times(messages))
        return features_df.select(*columns, baseline.category_flags())

    return _start_append_stream(
        feed_df, compute_features, warehouse, "live_features", trigger_interval
    )


def score_messages(
    feed_df: DataFrame,
    model: FraudModel,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Score every message with ``model`` and append the results to ``live_scores``."""
    return _start_append_stream(
        feed_df, partial(_scores, model), warehouse, "live_scores", trigger_interval
    )


def score_with_active_model(
    feed_df: DataFrame,
    model_store: Warehouse,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Score each batch with the active model in ``model_store`` and append to ``serviced_scores``.

    Each batch uses a single model version, which is recorded on its rows. The model is loaded before
    the stream starts and cached until a new version is saved.
    """
    model_cache: dict[int, FraudModel] = {}

    def get_active_model() -> tuple[int, FraudModel]:
        snapshot = model_store.snapshot()
        model_version = snapshot.marks.get(ACTIVE_MODEL_KEY, {}).get("edition")
        if model_version not in model_cache:
            model_cache.clear()
            model_cache[model_version] = FraudModel.load(snapshot)
        return model_version, model_cache[model_version]

    def score_batch(write_txn: WriteTransaction, messages: DataFrame) -> None:
        model_version, model = get_active_model()
        model_metadata = {
            "model_name": F.lit(model.ensemble.name),
            "model_edition": F.lit(model_version),
        }
        write_txn.append(
            "serviced_scores", _scores(model, messages).withColumns(model_metadata)
        )

    get_active_model()
    return start_stream(
        feed_df, warehouse, "serviced_scores", score_batch, trigger_interval
    )


def score_by_release(
    feed_df: DataFrame,
    history: ReleaseHistory,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append scores to ``released_scores``, using the release active when a message was received.

    Unlike swapping models between batches, this makes the scores independent of processing time.
    """

    def compute_scores(messages: DataFrame) -> DataFrame:
        columns = [
            "msg_id",
            "txn_id",
            "release_id",
            "model_name",
            "score",
            "prediction",
        ]
        return history.decide(messages).select(*columns)

    return _start_append_stream(
        feed_df, compute_scores, warehouse, "released_scores", trigger_interval
    )


def _scores(model: FraudModel, messages: DataFrame) -> DataFrame:
    scored_df = model.predict(with_parsed_times(messages))
    return scored_df.select("msg_id", "txn_id", "score", "prediction")


def _start_append_stream(
    feed_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
    table: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a stream that transforms each micro-batch and appends the result to ``table``.

    The transform runs per batch so that joins can detect and split skewed keys.
    """

    def append_batch(write_txn: WriteTransaction, messages: DataFrame) -> None:
        write_txn.append(table, transform(messages))

    return start_stream(feed_df, warehouse, table, append_batch, trigger_interval)
