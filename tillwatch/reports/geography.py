"""Geographic fraud reports: location rankings and hotspot regions."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.labels import case_counts, fraud_rate, is_labelled
from tillwatch.functions.numbers import total
from tillwatch.operators.grid import label_regions
from tillwatch.operators.lookup import Lookup
from tillwatch.operators.ordered import rank_descending
from tillwatch.session import materialize

CELLS_PER_DEGREE = 8

# A grid cell is a hotspot if its fraud rate is at least this multiple of the overall rate.
HOTSPOT_LIFT_THRESHOLD = Fraction(3, 2)


def rank_locations(
    transactions_df: DataFrame,
    location_cols: tuple[str, ...] = ("merch_state", "merch_city"),
) -> DataFrame:
    """Rank locations with at least one fraud case by case count. Ties get the same rank."""
    counts_df = (
        transactions_df.groupBy(*location_cols)
        .agg(*case_counts())
        .filter("fraud_cases > 0")
    )
    rates_df = counts_df.select(
        *location_cols, "fraud_cases", "n_rows", fraud_rate().alias("fraud_rate")
    )
    return rank_descending(materialize(rates_df), "fraud_cases")


def find_hotspot_regions(
    transactions_df: DataFrame, min_lift: Fraction = HOTSPOT_LIFT_THRESHOLD
) -> DataFrame:
    """Return grid cells with a high fraud rate, each labelled with its connected hotspot region."""
    cells_df = materialize(
        transactions_df.filter(is_labelled())
        .dropna(subset=["merch_lat", "merch_long"])
        .groupBy(
            F.floor(F.col("merch_lat") * CELLS_PER_DEGREE).alias("cell_y"),
            F.floor(F.col("merch_long") * CELLS_PER_DEGREE).alias("cell_x"),
        )
        .agg(*case_counts())
    )
    total_rows, total_frauds = cells_df.agg(
        total("n_rows"), total("fraud_cases")
    ).first()
    # Cross-multiply integers to avoid rounding errors for cells exactly at the threshold.
    hotspots_df = cells_df.filter(
        f"fraud_cases > 0 AND fraud_cases * {total_rows * min_lift.denominator}BD"
        f" >= n_rows * {total_frauds * min_lift.numerator}BD"
    )
    labelled_df = materialize(label_regions(hotspots_df, "cell_y", "cell_x"))
    regions_df = labelled_df.groupBy("region").agg(
        F.count("*").alias("region_cells"), F.sum("fraud_cases").alias("region_frauds")
    )
    size_cols = ["region_cells", "region_frauds"]
    enriched_df = Lookup.of(regions_df).attach(labelled_df, "region", *size_cols)
    return enriched_df.selectExpr(
        *hotspots_df.columns, "region.y AS region_y", "region.x AS region_x", *size_cols
    )
