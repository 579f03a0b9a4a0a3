"""Fixtures that force the corpus operators to use their code paths for large inputs."""

from collections.abc import Iterator

import pytest

from dockflow.llm.steps import BROADCAST_SETTING
from tests.support import settings


@pytest.fixture
def without_broadcasts(spark) -> Iterator[None]:
    spark.conf.set(BROADCAST_SETTING, "-1")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
    spark.conf.unset(BROADCAST_SETTING)
