"""Running aggregates of live traffic and scorer results, including late-arriving rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.columns import LABEL, TIME
from tillwatch.evaluation.cases import MODEL, is_alert
from tillwatch.features.baseline import CategoryBaseline
from tillwatch.functions.clock import hour_start, month_start
from tillwatch.functions.labels import is_labelled
from tillwatch.functions.rates import metric_columns
from tillwatch.operators.pruning import build_range_filter
from tillwatch.plans.maintenance import increment_totals
from tillwatch.sources.feed import with_parsed_times
from tillwatch.sources.warehouse import WriteTransaction, Warehouse
from tillwatch.streaming.runner import deduplicate_messages, start_stream

# A payment of at least this multiple of its category's mean is a spike.
SPIKE_RATIO = 5
# A message received more than this long after its payment is late.
LATENESS_THRESHOLD = "INTERVAL 1 HOUR"


def track_hourly_traffic(
    feed_df: DataFrame,
    baseline: CategoryBaseline,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``hourly_traffic``: volume, amount, spikes and late arrivals by hour and category."""
    timestamped_df = with_parsed_times(feed_df).filter(F.col(TIME).isNotNull())
    messages = deduplicate_messages(
        timestamped_df.select("msg_id", "received_at", TIME, "category", "amt")
    )

    def update_totals(write_txn: WriteTransaction, batch_df: DataFrame) -> None:
        increments_df = baseline.with_ratio(batch_df).select(
            hour_start().alias("hour_start"),
            "category",
            F.expr("1 AS n_messages"),
            F.expr("amt AS amt_total"),
            F.expr(
                f"int(category_avg > 0 AND amt >= {SPIKE_RATIO} * category_avg) AS n_spikes"
            ),
            F.expr(f"int(received_at > {TIME} + {LATENESS_THRESHOLD}) AS n_late"),
        )
        group_keys = ["hour_start", "category"]
        increment_totals(
            write_txn,
            "hourly_traffic",
            increments_df,
            group_keys,
            month_start("hour_start"),
        )

    return start_stream(
        messages, warehouse, "hourly_traffic", update_totals, trigger_interval
    )


def track_scorers(
    score_log_df: DataFrame,
    transactions_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``scorer_days``: each scorer's daily failure count and confusion matrix.

    Each batch is pre-aggregated per transaction, so a repeatedly scored transaction joins as a
    single row. Labels are read only for the ID ranges in the batch.
    """
    group_keys = [MODEL, "score_date"]

    def update_totals(write_txn: WriteTransaction, batch_df: DataFrame) -> None:
        labels_df = transactions_df.filter(
            is_labelled() & build_range_filter(batch_df, "row_id")
        )
        counts_df = batch_df.groupBy(
            MODEL, F.expr("date(scored_at) AS score_date"), "row_id"
        ).agg(
            F.count("*").alias("n_logged"),
            F.count_if(is_alert()).alias("alerts"),
            F.count_if(~is_alert()).alias("passes"),
        )
        increments_df = counts_df.join(
            labels_df.select("row_id", LABEL), "row_id", "left"
        ).selectExpr(
            *group_keys,
            "n_logged",
            "n_logged - alerts - passes AS n_failed",
            f"IF({LABEL} IS NULL, alerts + passes, 0) AS n_unlabelled",
            f"IF({LABEL} = 0, passes, 0) AS tn",
            f"IF({LABEL} = 0, alerts, 0) AS fp",
            f"IF({LABEL} = 1, passes, 0) AS fn",
            f"IF({LABEL} = 1, alerts, 0) AS tp",
        )
        increment_totals(
            write_txn,
            "scorer_days",
            increments_df,
            group_keys,
            month_start("score_date"),
        )

    return start_stream(
        score_log_df, warehouse, "scorer_days", update_totals, trigger_interval
    )


def build_scorer_report(warehouse: Warehouse) -> DataFrame:
    """Return the current ``scorer_days`` table with precision and recall columns added."""
    return warehouse.read("scorer_days").withColumns(
        metric_columns("precision", "recall")
    )
