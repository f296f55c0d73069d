"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from footfall.session import MIN_CHUNK_ROWS_SETTING, build_session
from tests.odd_shop import build_edge_case_dataset, write_table
from tests.support import setting

# The tests run many tiny jobs, for which the JVM's optimizing JIT compiler costs more than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} {FAST_STARTUP_JVM_OPTIONS}",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone. This one has a DST transition on 2025-03-09.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("footfall tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def tiny_pieces(spark: SparkSession) -> Iterator[None]:
    """Force hot keys to be split into chunks even on tiny inputs, as they would be in large tables."""
    with setting(spark, MIN_CHUNK_ROWS_SETTING, "1"):
        yield


@pytest.fixture
def few_partitions(spark: SparkSession) -> Iterator[None]:
    """Use two shuffle partitions to speed up tests that repeatedly open and close state stores."""
    with setting(spark, "spark.sql.shuffle.partitions", "2"):
        yield


@pytest.fixture(scope="session")
def shop_dir() -> str:
    """Return the directory containing one week of shop data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_shop() -> dict:
    """Return the rows of a small edge-case dataset, keyed by table."""
    return build_edge_case_dataset()


@pytest.fixture(scope="session")
def odd_dir(odd_shop: dict, tmp_path_factory: pytest.TempPathFactory) -> str:
    dataset_dir = str(tmp_path_factory.mktemp("odd_shop"))
    for table, rows in odd_shop.items():
        write_table(table, rows, table.path(dataset_dir))
    return dataset_dir


@pytest.fixture(params=["shop_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the shop and edge-case data directories."""
    return request.getfixturevalue(request.param)
