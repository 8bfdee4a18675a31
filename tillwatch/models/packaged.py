"""A classifier packaged with the category means used to compute its features."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.errors import LoadError, MissingInputError
from tillwatch.features.baseline import CategoryBaseline
from tillwatch.models.ensemble import TreeEnsemble
from tillwatch.sources.tables import read_table
from tillwatch.sources.warehouse import WriteTransaction, Snapshot

ACTIVE_MODEL_KEY = "model_in_service"


def read_ensemble(spark: SparkSession, data_dir: str, name: str) -> TreeEnsemble:
    """Read an ensemble from the ``saved_models`` and ``model_nodes`` tables in ``data_dir``."""
    tables = [
        read_table(spark, data_dir, table) for table in ("saved_models", "model_nodes")
    ]
    return TreeEnsemble.from_tables(*tables, name)


@dataclass(frozen=True)
class FraudModel:
    """The tree ensemble and category baseline needed to score raw transactions."""

    ensemble: TreeEnsemble
    baseline: CategoryBaseline

    @classmethod
    def from_data_folder(
        cls, spark: SparkSession, data_dir: str, name: str
    ) -> "FraudModel":
        """Load a packaged model and fit category means on the training table in ``data_dir``."""
        ensemble = read_ensemble(spark, data_dir, name)
        return cls(
            ensemble, CategoryBaseline.fit(read_table(spark, data_dir, "fraud_train"))
        )

    @classmethod
    def from_package(
        cls, spark: SparkSession, data_dir: str, name: str
    ) -> "FraudModel":
        """Load a packaged model and its ``model_category_means`` without reading training data."""
        ensemble = read_ensemble(spark, data_dir, name)
        means = read_table(spark, data_dir, "model_category_means")
        return cls(
            ensemble,
            CategoryBaseline.from_means(means.filter(F.col("model_name") == name)),
        )

    @classmethod
    def load(cls, snapshot: Snapshot) -> "FraudModel":
        """Load the active model from a warehouse snapshot."""
        ensemble = load_ensemble(snapshot)
        return cls(
            ensemble, CategoryBaseline.from_table(snapshot.read("model_baseline"))
        )

    def save(self, txn: WriteTransaction, **settings) -> None:
        """Save this model as the active model, along with its training ``settings``."""
        save_ensemble(txn, self.ensemble, **settings)
        txn.replace("model_baseline", self.baseline.to_table())

    def predict(self, transactions: DataFrame) -> DataFrame:
        """Add features, ``score`` and ``prediction``. Each row is scored independently."""
        return self.ensemble.predict(self.baseline.with_features(transactions))


def save_ensemble(txn: WriteTransaction, ensemble: TreeEnsemble, **settings) -> None:
    """Save and activate an ensemble without category means. It can only score precomputed features.

    The ensemble is read back and verified before commit, so a model that would predict differently
    after loading never replaces the previous one.
    """
    metadata, nodes = ensemble.to_tables(txn.spark)
    txn.replace("saved_models", metadata)
    txn.replace("model_nodes", nodes)
    txn.drop("model_baseline")
    version = txn.marks.get(ACTIVE_MODEL_KEY, {}).get("edition", 0) + 1
    txn.marks[ACTIVE_MODEL_KEY] = {
        "name": ensemble.name,
        "edition": version,
        **settings,
    }
    if load_ensemble(txn) != ensemble:
        raise LoadError(f"The model {ensemble.name} did not survive saving.")


def load_ensemble(snapshot: Snapshot) -> TreeEnsemble:
    """Load the active ensemble from a warehouse snapshot."""
    if ACTIVE_MODEL_KEY not in snapshot.marks:
        raise MissingInputError(
            "No model has been saved in this warehouse. Train one first."
        )
    tables = [snapshot.read(table) for table in ("saved_models", "model_nodes")]
    return TreeEnsemble.from_tables(*tables, snapshot.marks[ACTIVE_MODEL_KEY]["name"])
