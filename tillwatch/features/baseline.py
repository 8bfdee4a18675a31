"""Category baseline: the fitted category vocabulary and mean amount per category."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.columns import CATEGORY_PREFIX, NUMERIC_FEATURES, RATIO
from tillwatch.functions import clock
from tillwatch.functions.encoding import one_hot_array
from tillwatch.operators.lookup import Lookup


def amount_ratio(mean: Column | str) -> Column:
    """Divide the amount by ``mean``, returning null if either is null or the mean is zero."""
    return F.try_divide("amt", mean)


def with_time_features(transactions: DataFrame) -> DataFrame:
    """Add the features derived only from the row's timestamp and date of birth."""
    return transactions.withColumns(
        {
            "age": clock.age(),
            "is_night": clock.is_night(),
            "is_weekend": clock.is_weekend(),
        }
    )


@dataclass(frozen=True)
class CategoryBaseline:
    """The category vocabulary, in code point order, and each category's mean amount.

    When fitted on training data, it makes a row's features independent of the rest of its batch,
    as live scoring requires. When fitted on and applied to the same batch, it is equivalent to a
    window partitioned by category, without shuffling a whole category into one task.
    """

    categories: Lookup

    @classmethod
    def fit(cls, transactions: DataFrame) -> "CategoryBaseline":
        """Fit on all rows with a non-null category, in a single scan of two columns."""
        per_category = transactions.filter("category IS NOT NULL").groupBy("category")
        means = per_category.agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(amt) AS n_amounts"),
            F.expr("avg(amt) AS category_avg"),
        )
        return cls(Lookup.of(means).numbered("category", "vocabulary_no"))

    @classmethod
    def from_table(cls, table: DataFrame) -> "CategoryBaseline":
        """Load a baseline from the output of ``to_table``."""
        return cls(Lookup.of(table.drop("feature_name")))

    @classmethod
    def from_means(cls, means: DataFrame) -> "CategoryBaseline":
        """Build a baseline from precomputed ``category`` and ``category_avg`` values."""
        null_count_columns = dict.fromkeys(
            ["n_rows", "n_amounts"], F.lit(None).cast("bigint")
        )
        category_stats = means.select("category", "category_avg").withColumns(
            null_count_columns
        )
        return cls(Lookup.of(category_stats).numbered("category", "vocabulary_no"))

    def to_table(self) -> DataFrame:
        """Return one row per category.

        The first is the reference category, encoded as all zeros, so its ``feature_name`` is null.
        """
        name = F.when(
            F.col("vocabulary_no") > 0, F.concat(F.lit(CATEGORY_PREFIX), "category")
        )
        columns = ["category", "vocabulary_no", "n_rows", "n_amounts", "category_avg"]
        return self.categories.table.select(*columns, name.alias("feature_name"))

    def encoded_categories(self) -> list[str]:
        """Return the categories that have a one-hot column (all but the first)."""
        vocabulary = self.categories.held
        if vocabulary is None:
            vocabulary = self.categories.table.select(
                "vocabulary_no", "category"
            ).toArrow()
        return vocabulary.sort_by("vocabulary_no")["category"].to_pylist()[1:]

    def feature_names(self) -> list[str]:
        """Return all feature names in model input order."""
        return [
            *NUMERIC_FEATURES,
            *(CATEGORY_PREFIX + name for name in self.encoded_categories()),
        ]

    def with_ratio(self, transactions: DataFrame) -> DataFrame:
        """Add ``vocabulary_no``, ``category_avg`` and the ratio; null for unknown categories."""
        enriched = self.categories.attach(
            transactions, "category", "vocabulary_no", "category_avg"
        )
        return enriched.withColumn(RATIO, amount_ratio("category_avg"))

    def with_features(self, transactions: DataFrame) -> DataFrame:
        """Add all numeric features to a batch or stream, leaving the category as a string."""
        return with_time_features(self.with_ratio(transactions))

    @staticmethod
    def known_category() -> Column:
        """Return the category, or null if it is out of vocabulary. Apply ``with_ratio`` first."""
        return F.when(F.col("vocabulary_no").isNotNull(), F.col("category")).alias(
            "known_category"
        )

    def category_flags(self, drop_first: bool = True) -> Column:
        """One-hot encode the ``vocabulary_no`` added by ``with_ratio`` as an array column."""
        offset = int(drop_first)
        size = max(self.categories.count() - offset, 0)
        return one_hot_array(F.col("vocabulary_no") - offset, size).alias(
            "category_flags"
        )
