"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from inkweave.cli import QUERIES
from inkweave.session import build_session
from inkweave.sources.tables import SCHEMAS, create_literal_table
from tests.awkward import generate_edge_case_tables, write_table

SCALE_FACTORS = ("sf0.001", "sf0.01", "sf0.1")
CONCURRENT_QUERIES = 5


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[8,2]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Return dataset directories by scale factor, plus `awkward` and `empty` ones built here."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            f"set TEST_DATA_DIR to the folder that holds {', '.join(SCALE_FACTORS)}",
            returncode=4,
        )
    directories = {
        scale: str(Path(os.environ["TEST_DATA_DIR"]) / scale) for scale in SCALE_FACTORS
    }
    for dataset, tables in (
        ("awkward", generate_edge_case_tables()),
        ("empty", dict.fromkeys(SCHEMAS, ())),
    ):
        directory = tmp_path_factory.mktemp(dataset)
        for name, rows in tables.items():
            write_table(directory / f"{name}.parquet", name, rows)
        directories[dataset] = str(directory)
    return directories


@pytest.fixture(scope="module")
def running_queries(
    request: pytest.FixtureRequest, spark: SparkSession, data_dirs: dict[str, str]
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run queries for a module's selected tests concurrently, as one query leaves cores idle."""

    def run_query(query: str, data: str) -> pa.Table:
        return QUERIES[query](spark, data_dirs[data]).toArrow()

    selected_queries = dict.fromkeys(
        (test.callspec.params["query"], test.callspec.params["data"])
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    )
    pool = ThreadPoolExecutor(CONCURRENT_QUERIES)
    yield {key: pool.submit(run_query, *key) for key in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(
    running_queries: dict[tuple[str, str], Future], query: str, data: str
) -> pa.Table:
    """Return the result of the test's `query` on the dataset `data`."""
    return running_queries[query, data].result()


@pytest.fixture
def data_dir(data_dirs: dict[str, str], data: str) -> str:
    return data_dirs[data]


@pytest.fixture
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema (or input table name) and rows."""
    return lambda schema, *rows: create_literal_table(
        spark, rows, SCHEMAS.get(schema, schema)
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings: dict[str, str | None] = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure: Callable[[dict[str, str]], None]) -> None:
    """Disable auto-broadcast and partition coalescing to plan small inputs like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
