import numpy as np
import pyarrow as pa
import pytest

from tillwatch.llm import pu_learning
from tillwatch.llm.pu_learning import fit_positive_unlabelled
from tillwatch.session import checkpoint


def test_model_is_independent_of_partition_count(spark, monkeypatch):
    rng = np.random.default_rng(5)
    features = rng.normal(size=(600, 2))
    is_trusted = (features[:, 0] > 0) & (rng.random(600) < 0.5)
    table = pa.table({"features": features.tolist(), "is_trusted": is_trusted})
    df = checkpoint(spark.createDataFrame(table).repartition(12))
    baseline_model = fit_positive_unlabelled(df.coalesce(1), 2, 0.5)
    monkeypatch.setattr(pu_learning, "ROWS_PER_TASK", 50)
    assert fit_positive_unlabelled(df, 2, 0.5).weights == pytest.approx(
        baseline_model.weights, abs=1e-9
    )
    assert baseline_model.weights[1] > 1
