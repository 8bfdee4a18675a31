"""Tests for model training, loading and scoring. Uses fewer trees than the default for speed."""

from dataclasses import replace

import numpy as np
import pytest

from tests import made_up
from tillwatch.columns import TIME
from tillwatch.errors import MissingInputError
from tillwatch.models import ensemble, queries
from tillwatch.models.packaged import FraudModel
from tillwatch.sources.tables import read_table

N_TEST_TREES = 10


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def learnable_dir(spark, tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("learnable"), **made_up.make_learnable_tables()
    )


@pytest.fixture(scope="module")
def train(spark, learnable_dir):
    return read_table(spark, learnable_dir, "fraud_train")


@pytest.fixture(scope="module")
def holdout(spark, learnable_dir):
    return read_table(spark, learnable_dir, "fraud_test")


def make_payments(spark, n_rows: int, fraud_rate: str, amt: str = "1", age: str = "40"):
    """Generate synthetic payments from SQL expressions, with ``u`` and ``v`` uniform on [0, 1)."""
    uniform_exprs = [
        f"pmod(xxhash64(id, '{name}'), 1000000) / 1e6 AS {name}" for name in "uvw"
    ]
    return spark.range(n_rows).selectExpr(
        "id AS row_id",
        *uniform_exprs,
        f"double({amt}) AS amt",
        f"int({age}) AS years",
        "'fuel' AS category",
        f"TIMESTAMP_NTZ '2024-01-01 12:00:00' AS {TIME}",
        "make_date(2024 - years, 1, 1) AS dob",
        f"int(w < {fraud_rate}) AS is_fraud",
    )


def test_feature_contributions_plus_base_value_equal_score(spark, data_dir, holdout):
    model = FraudModel.from_data_folder(spark, data_dir, "forest_2022")
    nodes = model.ensemble.nodes.to_pandas()
    scored_df = model.predict(holdout)
    rows = scored_df.select("score", model.ensemble.contributions(scored_df)).collect()
    base_value = nodes[nodes.node_no == 0].node_value.mean()
    assert all(
        base_value + sum(contributions) == pytest.approx(score, abs=1e-7)
        for score, contributions in rows
    )


def test_missing_model_raises_descriptive_error(spark, data_dir, warehouse):
    with pytest.raises(MissingInputError, match="no saved model named absent"):
        FraudModel.from_data_folder(spark, data_dir, "absent")
    with pytest.raises(MissingInputError, match="Train one first"):
        FraudModel.load(warehouse.snapshot())
