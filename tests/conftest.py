"""Shared fixtures for the Spark session and the test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from dawnchorus.operators import components, fitting, joins
from dawnchorus.session import build_session
from tests.awkward import write_edge_case_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "dawnchorus-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test with a large UTC offset.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory containing a small sample of every table."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def larger_sample() -> str:
    """Return the directory of a sample large enough to test statistical estimates."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return a directory of small tables with frequent edge-case values and key collisions."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(params=["sample", "awkward"])
def tables(request) -> str:
    """Run the test against both the sample and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_huge(spark, monkeypatch) -> Iterator[None]:
    """Force the large-table code paths (salted, staged and distributed) on small inputs."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10)
    monkeypatch.setattr(components, "EDGES_PER_TASK", 40)
    monkeypatch.setattr(fitting, "ROWS_PER_TASK", 5)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
