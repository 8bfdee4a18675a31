import pytest

from tillwatch.llm import joins, recipe
from tillwatch.llm.vocabularies import read_merge_ranks


@pytest.fixture(scope="package", autouse=True)
def small_groups_are_hot():
    """Lower the join thresholds so small test tables exercise the skew-handling code path."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "MIN_HOT_ROWS", 3)
        patch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        yield


@pytest.fixture
def small_tables_are_broadcast(monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 2**20)


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    return read_merge_ranks(recipe.BYTE_VOCABULARY)
