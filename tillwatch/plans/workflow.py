"""End-to-end pipeline from CSV files to a holdout report, in five resumable stages.

Stages share state only through the warehouse. Each stage commits its tables and completion marker
atomically, so an interrupted run never leaves a stage partly applied. The marker records the
settings, files and table versions the stage used, so changing any of them triggers a rerun.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.columns import DATASET_TABLES
from tillwatch.errors import MissingInputError
from tillwatch.evaluation.metrics import evaluate
from tillwatch.features.baseline import CategoryBaseline
from tillwatch.functions.rates import CONFUSION_CELLS, metric_columns
from tillwatch.models.experiments import scored_cases
from tillwatch.models.fitting import TREES
from tillwatch.models.packaged import FraudModel
from tillwatch.operators.sampling import first_rows
from tillwatch.plans.ingest import replace_tables
from tillwatch.plans.modelling import REPORTED_METRICS, select_model, write_features
from tillwatch.reports.profile import profile
from tillwatch.sources.inbox import CsvFiles
from tillwatch.sources.warehouse import WriteTransaction, Snapshot, Warehouse

log = logging.getLogger(__name__)

# Stages in execution order, mapped to their input tables.
STAGES = {
    "load": (),
    "profile": ("fraud_train",),
    "features": ("fraud_train",),
    "train": ("features",),
    "evaluate": ("fraud_test", "model_nodes"),
}


@dataclass(frozen=True)
class Workflow:
    """A pipeline run from CSV files to a holdout report.

    By default, all rows and the training means are used throughout. The last four settings
    reproduce a system that processes data in chunks and truncates its input, so that results can
    be compared.

    Attributes:
        warehouse: Destination for the results.
        files: Input CSV files. Required only by the load stage.
        trees: Number of trees in each candidate model.
        max_depth: Maximum tree depth. Overrides both models' defaults.
        max_bins: Maximum number of bins per feature. Overrides both models' defaults.
        feature_format: 'csv' or 'parquet'.
        block_rows: Compute the training ratios within blocks of this many rows.
        train_rows: Limit training and validation to the first N rows.
        holdout_rows: Limit evaluation to the first N rows. Reported as ``cut_at_rows``.
        own_holdout_means: Compute the holdout ratios from the holdout's own category means.
    """

    warehouse: Warehouse
    files: CsvFiles | None = None
    trees: int = TREES
    max_depth: int | None = None
    max_bins: int | None = None
    feature_format: str = "csv"
    block_rows: int | None = None
    train_rows: int | None = None
    holdout_rows: int | None = None
    own_holdout_means: bool = False

    def is_finished(self, stage: str) -> bool:
        """Return whether a stage has completed with the current settings and inputs."""
        snapshot = self.warehouse.snapshot()
        if stage == "load" and self.files is None:
            return all(map(snapshot.has, DATASET_TABLES.values()))
        return snapshot.marks.get(f"stage:{stage}") == self._basis(stage, snapshot)

    def run(self) -> DataFrame:
        """Run all unfinished stages and return the summary."""
        for stage in STAGES:
            if not self.is_finished(stage):
                self.run_stage(stage)
        return self.summary()

    def run_stage(self, stage: str) -> None:
        """Run a single stage, even if it has already completed."""
        log.info("The %s stage starts.", stage)
        handlers = {
            "load": self._load,
            "profile": self._profile,
            "features": self._features,
            "train": self._train,
            "evaluate": self._evaluate,
        }
        with self.warehouse.change() as tx:
            tx.marks[f"stage:{stage}"] = self._basis(stage, tx)
            handlers[stage](tx)

    def summary(self) -> DataFrame:
        """Return a single row with per-stage row counts and the holdout metrics."""
        snapshot = self.warehouse.snapshot()
        row_counts = snapshot.row_counts(
            *filter(snapshot.has, [*DATASET_TABLES.values(), "quarantine"])
        )
        label_counts_df = snapshot.read("fraud_profile").filter("dimension = 'label'")
        fraud_row = label_counts_df.filter("bucket = '1'").first()
        best_model_row = snapshot.read("leaderboard").filter("is_best").first()
        counts = {
            "train_rows": row_counts["fraud_train"],
            "test_rows": row_counts["fraud_test"],
            "rejected_lines": row_counts.get("quarantine", 0),
            "train_frauds": fraud_row.cases if fraud_row else 0,
            "feature_rows": snapshot.marks["feature_rows"],
            "n_validation": best_model_row.n_validation,
        }
        return snapshot.read("holdout_report").select(
            *[F.lit(n).cast("bigint").alias(name) for name, n in counts.items()],
            F.expr("n_rows AS holdout_rows"),
            F.expr("n_frauds AS holdout_frauds"),
            F.lit(best_model_row.model).alias("best_model"),
            *CONFUSION_CELLS,
            "f1",
            "roc_auc",
        )

    def _basis(self, stage: str, snapshot: Snapshot) -> dict:
        """Return a stage's fingerprint: the settings and input versions its output depends on."""
        if stage == "load":
            return {
                "settings": [str(self.files)],
                "inputs": self.files and self.files.digest(),
            }
        settings = {
            "profile": [],
            "features": [self.feature_format, self.block_rows],
            "train": [self.trees, self.max_depth, self.max_bins, self.train_rows],
            "evaluate": [self.holdout_rows, self.own_holdout_means],
        }
        return {
            "settings": settings[stage],
            "inputs": [*map(snapshot.changed_in, STAGES[stage])],
        }

    def _load(self, tx: WriteTransaction) -> None:
        if self.files is None:
            raise MissingInputError(
                "The load stage must be told where the CSV files are."
            )
        counts = replace_tables(tx, self.files.deliveries())
        if not counts["load_progress"]:
            raise MissingInputError(f"There are no CSV files at {self.files}.")

    def _profile(self, tx: WriteTransaction) -> None:
        tx.replace("fraud_profile", profile(tx.read("fraud_train")))

    def _features(self, tx: WriteTransaction) -> None:
        write_features(tx, tx.read("fraud_train"), self.feature_format, self.block_rows)

    def _train(self, tx: WriteTransaction) -> None:
        tree_params = {"max_depth": self.max_depth, "max_bins": self.max_bins}
        select_model(tx, self.trees, self.train_rows, **tree_params)

    def _evaluate(self, tx: WriteTransaction) -> None:
        model = FraudModel.load(tx)
        holdout_df = tx.read("fraud_test")
        if self.holdout_rows:
            log.warning(
                "Only the first %d holdout rows are evaluated.", self.holdout_rows
            )
            holdout_df = first_rows(holdout_df, self.holdout_rows)
        if self.own_holdout_means:
            model = FraudModel(model.ensemble, CategoryBaseline.fit(holdout_df))
        metrics_df = evaluate(scored_cases(model, holdout_df))
        report_df = metrics_df.select("n_rows", "n_frauds", *REPORTED_METRICS)
        limit_cols = {"cut_at_rows": F.lit(self.holdout_rows or None).cast("bigint")}
        tx.replace(
            "holdout_report",
            report_df.withColumns(metric_columns("false_positive_rate") | limit_cols),
        )
