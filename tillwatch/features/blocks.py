"""Spending ratios as computed by a system that processes a table in fixed-size blocks.

Such a system computes category means per block, so its features depend on the block size.
These jobs reproduce those features and measure their sensitivity to the block size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.columns import RATIO
from tillwatch.features.baseline import CategoryBaseline, amount_ratio
from tillwatch.functions.numbers import round_half_up
from tillwatch.operators.ordered import add_row_index
from tillwatch.operators.reshape import create_literal_df

BLOCK_ROWS = 200_000
COMPARED_BLOCK_ROWS = (1_000, 50_000, 100_000, 200_000)
ROWS_PER_TASK = 200_000

# A ratio counts towards ``n_moved`` if it differs from the global ratio by more than this.
RATIO_DIFF_THRESHOLD = 0.1


def with_block_ratio(
    transactions: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add ``block_no`` in ``row_id`` order, plus the per-block category mean and ratio.

    The window is safe from skew because the block size bounds each partition.
    """
    indexed = add_row_index(transactions, "row_id", "position")
    blocks = indexed.withColumn("block_no", F.expr(f"position DIV {block_rows}")).drop(
        "position"
    )
    mean = F.avg("amt").over(Window.partitionBy("block_no", "category"))
    with_mean = blocks.withColumn(
        "category_avg", F.when(F.col("category").isNotNull(), mean)
    )
    return with_mean.withColumn(RATIO, amount_ratio("category_avg"))


def compare_block_sizes(
    transactions: DataFrame, sizes: Sequence[int] = COMPARED_BLOCK_ROWS
) -> DataFrame:
    """Measure how much per-block ratios differ from global ratios for each block size."""
    spark = transactions.sparkSession
    n_rows = transactions.count()
    # Shuffle the category index rather than the string, and compute ratios after the shuffle.
    # Row-indexing scans that need only the ids skip the lookup.
    baseline = CategoryBaseline(
        CategoryBaseline.fit(transactions).categories.unique_by("category")
    )
    enriched = baseline.with_ratio(transactions.select("row_id", "category", "amt"))
    value_columns = ["vocabulary_no", "category_avg", "amt"]
    indexed = add_row_index(
        enriched.select("row_id", *value_columns), "row_id", "position"
    )

    # Every block size is a multiple of the GCD, so ``piece`` determines all of a row's blocks.
    sizes, size_gcd = sorted(sizes, reverse=True), math.gcd(*sizes)
    block_ids = {
        f"block_{size}": F.expr(f"piece DIV {size // size_gcd}") for size in sizes
    }
    global_ratio = amount_ratio("category_avg")
    df = indexed.filter(global_ratio.isNotNull())
    df = df.selectExpr(f"position DIV {size_gcd} AS piece", *value_columns)

    # Size partitions by row count: Spark uses shuffle bytes, giving each task many rows to sort.
    n_partitions = max(
        math.ceil(n_rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    # Each window is also partitioned by its enclosing blocks, so that all windows over nested
    # blocks can reuse this single shuffle and sort.
    df = df.repartition(n_partitions, "vocabulary_no", block_ids[f"block_{sizes[0]}"])
    df = df.withColumns(block_ids).sortWithinPartitions("vocabulary_no", *block_ids)
    for size in sizes:
        block_keys = [
            f"block_{outer_size}" for outer_size in sizes if outer_size % size == 0
        ]
        block_mean = F.avg("amt").over(Window.partitionBy("vocabulary_no", *block_keys))
        df = df.withColumn(str(size), F.abs(amount_ratio(block_mean) - global_ratio))
    diff_stats = (
        df.unpivot([], [str(size) for size in sizes], "block_size", "gap")
        .withColumn("gap", round_half_up(F.col("gap"), 6))
        .groupBy(F.col("block_size").cast("int").alias("block_size"))
        .agg(
            F.count("gap").alias("n_compared"),
            F.avg("gap").alias("mean_gap"),
            F.max("gap").alias("max_gap"),
            F.count_if(F.col("gap") > RATIO_DIFF_THRESHOLD).alias("n_moved"),
        )
    )
    block_counts = [(size, len(range(0, n_rows, size))) for size in sizes]
    all_sizes = create_literal_df(
        spark, block_counts, "block_size int, n_blocks bigint"
    )
    return all_sizes.join(diff_stats, "block_size", "left").fillna(
        0, ["n_compared", "n_moved"]
    )
