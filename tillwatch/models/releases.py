"""Model release history and point-in-time scoring."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.errors import MissingInputError
from tillwatch.functions.clock import epoch_micros
from tillwatch.models.packaged import FraudModel
from tillwatch.operators.reshape import get_latest_per_key, union_all
from tillwatch.sources.feed import with_parsed_times
from tillwatch.sources.tables import read_table


class Release(NamedTuple):
    """A model release, active from ``start`` (epoch microseconds, inclusive) until the next one."""

    start: int
    release_id: int
    model_name: str


def read_releases(spark: SparkSession, data_dir: str) -> list[Release]:
    """Return releases in chronological order, keeping the highest ``release_id`` per start time."""
    releases = read_table(spark, data_dir, "model_releases")
    deduplicated = get_latest_per_key(releases, ["in_service_from"], ["release_id"])
    rows = deduplicated.select(
        epoch_micros("in_service_from"), "release_id", "model_name"
    ).collect()
    if not rows:
        raise MissingInputError("No model has been released.")
    return sorted(Release(*row) for row in rows)


def load_latest_released_model(spark: SparkSession, data_dir: str) -> FraudModel:
    """Load the latest released model with its packaged category means."""
    return FraudModel.from_package(
        spark, data_dir, read_releases(spark, data_dir)[-1].model_name
    )


@dataclass(frozen=True)
class ReleaseHistory:
    """All releases and the models they reference."""

    releases: list[Release]
    models: Mapping[str, FraudModel]

    @classmethod
    def from_data_folder(cls, spark: SparkSession, data_dir: str) -> "ReleaseHistory":
        """Load each released model once, even if several releases reference it."""
        releases = read_releases(spark, data_dir)
        names = sorted({release.model_name for release in releases})
        return cls(
            releases, {n: FraudModel.from_package(spark, data_dir, n) for n in names}
        )

    def decide(self, messages: DataFrame) -> DataFrame:
        """Score each message with the model that was active when it was received.

        Adds ``release_id``, ``model_name``, ``score`` and ``prediction``, all null for messages
        received before the first release. The model is selected by ``received_at`` alone, so a
        replay gives the same results.
        """
        active_release = F.when(F.lit(False), None)
        for start, release_id, name in reversed(self.releases):
            release = F.struct(F.lit(release_id).cast("bigint"), F.lit(name))
            active_release = active_release.when(
                epoch_micros("received_at") >= start, release
            )
        active_release = active_release.cast(
            "struct<release_id: bigint, model_name: string>"
        )
        with_release = with_parsed_times(messages).withColumns(
            {
                "release_id": active_release.release_id,
                "model_name": active_release.model_name,
            }
        )
        scored_dfs = [
            model.predict(with_release.filter(F.col("model_name") == name))
            for name, model in self.models.items()
        ]
        predictions = union_all(
            [*scored_dfs, with_release.filter("model_name IS NULL")]
        )
        return predictions.select(*with_release.columns, "score", "prediction")
