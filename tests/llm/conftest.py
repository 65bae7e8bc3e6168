"""Fixtures for the text operators."""

import pytest

from marketpanel.operators.skew import BROADCAST_SETTING
from tests.support.tables import setting


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(spark, request):
    """Run a test with lookup table broadcasting enabled, and again with it disabled."""
    with setting(
        spark, BROADCAST_SETTING, 400_000 if request.param == "broadcast" else -1
    ):
        yield


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")
