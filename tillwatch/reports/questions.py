"""Aggregations for eight recurring business questions about fraud, computed in a single scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.columns import LABEL
from tillwatch.functions.labels import case_counts, fraud_rate, is_fraud
from tillwatch.functions.numbers import bucket_label, total
from tillwatch.reports.profile import get_fraud_dimensions

AMOUNT_BAND_EDGES = (0, 10, 50, 100, 250, 500, 1000)


def _get_question_dimensions() -> dict[str, Column]:
    """Map each question, in report order, to its grouping expression."""
    dimensions = get_fraud_dimensions()
    return {
        "How rare is fraud?": F.col(LABEL),
        "Which categories are hit most?": dimensions["category"],
        "At which hours does fraud peak?": dimensions["hour"],
        "Which states are hotspots?": F.col("merch_state"),
        "How large are fraudulent payments?": bucket_label("amt", AMOUNT_BAND_EDGES),
        "Which age groups are targeted?": dimensions["age_group"],
        "Are weekends worse than weekdays?": dimensions["day_type"],
        "Which merchants are hit most?": F.col("merchant"),
    }


def aggregate_by_question(transactions_df: DataFrame) -> DataFrame:
    """Aggregate row counts, fraud counts, fraud rates and amounts per question and answer."""
    questions = _get_question_dimensions()
    answers = F.array(*[answer.cast("string") for answer in questions.values()])
    aggregated_df = (
        transactions_df.select(
            F.posexplode(answers).alias("position", "answer"), "amt", LABEL
        )
        .groupBy("position", "answer")
        .agg(
            *case_counts(),
            F.avg("amt").alias("avg_amt"),
            total(F.when(is_fraud(), F.col("amt"))).alias("fraud_amt"),
        )
    )
    return aggregated_df.select(
        F.expr("position + 1 AS question_no"),
        F.get(F.lit(list(questions)), "position").alias("question"),
        "answer",
        "n_rows",
        "fraud_cases",
        fraud_rate().alias("fraud_rate"),
        "avg_amt",
        "fraud_amt",
    )
