import os
from pathlib import Path

import pytest

from tests import made_up
from tillwatch.operators import slices
from tillwatch.session import build_session
from tillwatch.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a time zone with DST, which must not affect any result."""
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", autouse=True)
def slice_small_tables():
    """Lower the slice threshold so ordered operations use the large-table code path in tests."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(slices, "MIN_SLICE_ROWS", 40)
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    return made_up.make_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(spark, awkward, tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
