import os

import pytest
from pyspark.sql import DataFrameReader

from tests import markets
from themetide.session import start_session
from themetide.sources.workspace import Workspace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        # Tests rerun the same small plans, so codegen and plan descriptions would otherwise dominate the runtime.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.ui.explainMode": "simple",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Use a zone with a large UTC offset and daylight saving time to expose time zone bugs.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = start_session("themetide-tests", "local[*]", **options)
    yield session
    session.stop()


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, tmp_path / "workspace")


def get_test_data_path(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the path to the sample market dataset (50 tickers over three years)."""
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_folder() -> str:
    """Return the path to the large market dataset (500 tickers)."""
    return get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return markets.write_market(
        tmp_path_factory.mktemp("awkward"), **markets.generate_edge_case_market()
    )


@pytest.fixture(scope="session")
def planted_folder(tmp_path_factory) -> str:
    return markets.write_market(
        tmp_path_factory.mktemp("planted"), **markets.generate_synthetic_market()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return markets.write_market(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def folder(request) -> str:
    """Parametrize a test over the sample and edge-case market datasets."""
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles still produce multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def scanned(monkeypatch) -> list[str]:
    """Return a list that records every path passed to ``DataFrameReader.parquet``."""
    scanned_paths = []
    read_parquet = DataFrameReader.parquet
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda reader, *paths: scanned_paths.extend(paths)
        or read_parquet(reader, *paths),
    )
    return scanned_paths
