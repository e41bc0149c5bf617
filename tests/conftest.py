"""Shared fixtures for the Spark session and the sample data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.awkward_data import generate_edge_case_tables
from tests.builders import make_transfer_records, write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a session in a time zone with DST to expose time-zone-dependent behaviour."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "3g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config("spark.sql.session.timeZone", "Europe/London")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small inputs are partitioned like large ones."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Return the sample data directory with about 10,000 transfers."""
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    """Return the sample data directory with about 100,000 transfers."""
    return _get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small synthetic tables with nulls, duplicates, ties and hot keys."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def run(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., DataFrame]:
    """Return a query runner that writes a default transfer per override dict, plus extra tables."""

    def run_query(query: Callable, *overrides: dict, **tables: list[dict]) -> DataFrame:
        data_dir = tmp_path_factory.mktemp("tables")
        return query(
            spark,
            write_tables(
                data_dir, transfers=make_transfer_records(overrides), **tables
            ),
        )

    return run_query


def _get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))
