from __future__ import annotations

from collections.abc import Iterator

import pytest

from lanecast.llm.corpus import BROADCAST_THRESHOLD_KEY
from tests.comparing import settings


@pytest.fixture
def without_broadcasts(spark) -> Iterator[None]:
    """Disable broadcast joins to simulate a corpus whose lookup tables are too large for them."""
    with settings(
        spark,
        {BROADCAST_THRESHOLD_KEY: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield
