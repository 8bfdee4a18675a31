"""Range-partition a sort key into similarly sized slices using a bounded sample.

The sample only affects how work is partitioned, never the results.
"""

import json
import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.columns import SEED

SLICE, SALT = "_slice", "_salt"

MIN_SLICE_ROWS = 2_000
TARGET_SLICE_ROWS = 1_000_000
MAX_SLICES = 100_000
SLICES_PER_CORE = 4
SAMPLES_PER_SLICE = 32

# At or above this magnitude, adjacent integers can map to the same double.
_DOUBLE_EXACT_INT_LIMIT = 2.0**53


def choose_slice_count(spark: SparkSession, n_rows: int) -> int:
    """Choose a slice count for ``n_rows`` that uses all cores and avoids oversized slices."""
    cores = spark.sparkContext.defaultParallelism
    target_slices = max(SLICES_PER_CORE * cores, n_rows // TARGET_SLICE_ROWS)
    return max(min(target_slices, n_rows // MIN_SLICE_ROWS, MAX_SLICES), 1)


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the keys with more rows than fit in one slice (at most ``MAX_SLICES / 2`` keys)."""
    keys, counts = np.unique(_sample_quantile_keys(df, F.col(key)), return_counts=True)
    return keys[counts > 1].tolist()


@dataclass(frozen=True)
class KeySlices:
    """Contiguous range partitions of a numeric key.

    Slice 0 holds the keys below ``starts[0]``, and so on. Each hot key gets a dedicated slice, and
    ``salts`` holds the number of salt buckets per slice. Salting is safe for ordered operations
    because rows with equal keys have no defined relative order.
    """

    starts: tuple[float, ...] = ()
    salts: tuple[int, ...] = (1,)

    @classmethod
    def sample(cls, df: DataFrame, key: str) -> "KeySlices":
        """Build roughly balanced slices by sampling ``df``. Runs a count and a scan of the key."""
        quantile_keys = _sample_quantile_keys(df, _as_double(key))
        keys, counts = np.unique(quantile_keys, return_counts=True)
        is_hot = (counts > 1) & (np.abs(keys) < _DOUBLE_EXACT_INT_LIMIT)
        starts = np.union1d(keys, np.nextafter(keys[is_hot], math.inf))
        salts = np.ones(len(starts) + 1, dtype=int)
        salts[np.searchsorted(starts, keys[is_hot]) + 1] = counts[is_hot]
        return cls(tuple(starts.tolist()), tuple(salts.tolist()))

    @property
    def count(self) -> int:
        """The number of slices."""
        return len(self.salts)

    def assign(self, df: DataFrame, key: str) -> DataFrame:
        """Add the ``SLICE`` column, which increases with the key and is null for null keys."""
        if not self.starts:
            return df.withColumn(SLICE, F.when(F.col(key).isNotNull(), 0))
        splits = [-math.inf, *self.starts, math.inf]
        bucketizer = Bucketizer(splits=splits, inputCol="_key", outputCol="_bucket")
        bucketed_df = bucketizer.transform(df.withColumn("_key", _as_double(key)))
        return bucketed_df.withColumn(SLICE, F.col("_bucket").cast("int")).drop(
            "_key", "_bucket"
        )

    def salt(self, row_hash: Column) -> Column:
        """Return a hash-based salt that distributes rows whose ``SLICE`` is skewed or null."""
        salts = F.from_json(F.lit(json.dumps(self.salts)), "array<int>")
        return F.pmod(row_hash, F.coalesce(F.get(salts, SLICE), F.lit(MAX_SLICES)))


def _sample_quantile_keys(df: DataFrame, key: Column) -> np.ndarray:
    """Estimate key quantiles, about one per slice. A key spanning several slices is repeated."""
    n_rows = df.count()
    n_slices = choose_slice_count(df.sparkSession, n_rows)
    if n_slices == 1:
        return np.empty(0)
    fraction = min(1.0, n_slices * SAMPLES_PER_SLICE / n_rows)
    sample = df.select(key.alias("key")).sample(fraction, SEED).dropna().toArrow()
    return np.sort(sample["key"].to_numpy())[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]


def _as_double(key: str) -> Column:
    """Cast to double, adding zero to normalize -0.0 (equal to 0.0 in Spark, not in binary search)."""
    return F.col(key).cast("double") + 0.0
