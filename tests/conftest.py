"""Shared fixtures for the Spark session, test data folders and job results."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from hooplake.jobs import all_jobs
from hooplake.operators.joins import BROADCAST_LIMIT_SETTING
from hooplake.session import build_session
from hooplake.sources.history import SCHEMAS
from hooplake.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import (
    JobResult,
    assert_scalable,
    get_physical_plan,
    session_with,
    write_table,
)


def pytest_collection_modifyitems(items):
    """Run tests that need job results last, so the jobs can run in the background during the other tests."""
    items.sort(
        key=lambda item: bool({"job_rows", "job_result"} & set(item.fixturenames))
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "hooplake tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Use only the C1 JIT compiler, which is faster for thousands of tiny queries.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def plans_checked_at_every_write() -> Iterator[None]:
    """Check that the physical plan of every Parquet write is scalable.

    Most of a job's work goes into writing tables and intermediate results, not the DataFrame it returns.
    """
    original_write = DataFrameWriter.parquet

    def checked_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        assert_scalable(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", checked_write):
        yield


@pytest.fixture(scope="session")
def at_scale(spark) -> SparkSession:
    """Return a session that plans small tables like large ones: no broadcast joins, and skewed partitions are split."""
    return session_with(
        spark,
        {
            BROADCAST_LIMIT_SETTING: "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        },
    )


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return data folders keyed by dataset kind: two sizes of regular data, edge cases, and empty tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    tables = generate_edge_case_tables()
    for name in SCHEMAS:
        write_table(edge_case_dir / f"{name}.parquet", name, tables[name])
        write_table(empty_dir / f"{name}.parquet", name, [])
    paths = {
        "small": data_dir / "sf0.001",
        "medium": data_dir / "sf0.01",
        "awkward": edge_case_dir,
        "empty": empty_dir,
    }
    return {kind: str(path) for kind, path in paths.items()}


@pytest.fixture(scope="session")
def job_result(request, spark, folders) -> Iterator[Callable[[str, str], JobResult]]:
    """Provide a lookup of results by job name and dataset kind. Jobs run concurrently and results are cached."""

    def run_job(name: str, kind: str) -> JobResult:
        df = all_jobs()[name](spark, folders[kind])
        return JobResult(df.dtypes, df.collect(), get_physical_plan(df))

    pool = ThreadPoolExecutor(5)
    submit_job = cache(partial(pool.submit, run_job))
    for name, kind in _job_cases(request):
        submit_job(name, kind)
    yield lambda name, kind: submit_job(name, kind).result()
    pool.shutdown(cancel_futures=True)


def _job_cases(request) -> list[tuple[str, str]]:
    """Return ``(job, kind)`` for each selected test that is parametrized with both."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    return [
        (case["job"], case["kind"]) for case in cases if {"job", "kind"} <= case.keys()
    ]


@pytest.fixture(scope="session", autouse=True)
def jobs_started_early(request):
    if _job_cases(request):
        request.getfixturevalue("job_result")


@pytest.fixture(scope="session")
def job_rows(job_result) -> Callable[[str, str], list]:
    """Provide a lookup of output rows by job name and dataset kind."""
    return lambda name, kind: job_result(name, kind).rows


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
