"""Per-attack model evaluation. A card is blocked at the first alert, so later alerts are ignored."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.columns import TIME
from tillwatch.evaluation.cases import MODEL, get_latest_decisions, is_alert
from tillwatch.functions.clock import epoch_micros
from tillwatch.functions.labels import is_fraud
from tillwatch.functions.numbers import total
from tillwatch.operators.lookup import join_skew_aware
from tillwatch.session import materialize

ATTACK_GAP = timedelta(hours=48)

_ATTACK_KEYS = ["card_id", "attack_start"]


def sessionise_frauds(
    transactions: DataFrame, gap: timedelta = ATTACK_GAP
) -> DataFrame:
    """Sessionise each card's frauds into attacks, identified by ``attack_start``.

    Frauds with a null card or timestamp are dropped. A fraud continues an attack if it occurs at
    most ``gap`` after the previous one. Frauds in the same period of length ``gap`` always share
    an attack, so they are pre-aggregated by period. The window then processes one row per period,
    regardless of how many frauds the card has.
    """
    gap_micros = gap // timedelta(microseconds=1)
    period = epoch_micros() - F.pmod(epoch_micros(), max(gap_micros, 1))
    valid_frauds = transactions.filter(is_fraud()).dropna(subset=["card_id", TIME])
    frauds = materialize(
        valid_frauds.select("row_id", "card_id", TIME, "amt", period.alias("period"))
    )

    keys = ["card_id", "period"]
    card_window = Window.partitionBy("card_id").orderBy("period")
    periods = frauds.groupBy(*keys).agg(
        F.min(TIME).alias("first"), F.max(TIME).alias("last")
    )
    idle_micros = epoch_micros("first") - F.lag(epoch_micros("last")).over(card_window)
    boundaries = periods.withColumn(
        "opening", F.when(idle_micros <= gap_micros, None).otherwise(F.col("first"))
    )
    attack_starts = boundaries.select(
        *keys, F.max("opening").over(card_window).alias("attack_start")
    )
    return join_skew_aware(frauds, attack_starts, keys).drop("period")


def detection_delays(score_log: DataFrame, frauds: DataFrame) -> DataFrame:
    """Return the first alert, and the fraud count and loss before it, per model and attack.

    ``frauds`` is the output of ``sessionise_frauds``.
    """
    frauds = materialize(frauds)
    grouped_decisions = get_latest_decisions(score_log, frauds).groupBy(
        *_ATTACK_KEYS, MODEL
    )
    first_alerts = grouped_decisions.agg(
        F.count("*").alias("n_scored"),
        F.min(F.when(is_alert(), F.col(TIME))).alias("first_alert"),
    )
    scorers = F.collect_list(F.struct(MODEL, "n_scored", "first_alert")).alias(
        "scorers"
    )
    joined = join_skew_aware(
        frauds,
        materialize(first_alerts.groupBy(*_ATTACK_KEYS).agg(scorers)),
        _ATTACK_KEYS,
    )
    is_before_alert = F.coalesce(F.col(TIME) < F.col("first_alert"), F.lit(True))
    return (
        joined.select("*", F.inline("scorers"))
        .groupBy(MODEL, *_ATTACK_KEYS)
        .agg(
            F.count("*").alias("n_frauds"),
            F.max("n_scored").alias("n_scored"),
            F.max("first_alert").alias("first_alert"),
            F.count_if(is_before_alert).alias("frauds_before"),
            total(F.when(is_before_alert & (F.col("amt") > 0), F.col("amt"))).alias(
                "lost_amt"
            ),
        )
    )
