from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from stockval.operators.ordered import SLICE_ROWS_SETTING
from stockval.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.tables import write_tables

pytest.register_assert_rewrite("tests.compare")
pytest_plugins = ["tests.side_by_side", "tests.stops"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "6g",
        # Test queries are too short to benefit from the optimizing JIT compiler (C2).
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:+UseTransparentHugePages"
            " -XX:ReservedCodeCacheSize=512m"
        ),
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def slicing_spark(spark: SparkSession) -> SparkSession:
    """Return a session with a tiny slice size, so even groups of a few dozen rows are sliced."""
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "3")
    return session


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(f"set TEST_DATA_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )
