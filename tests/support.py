"""Helpers for building test data and comparing results."""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from typing import NamedTuple
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from hooplake.crosscheck import build_standalone_sql, statement_files
from hooplake.sources.history import SCHEMAS
from hooplake.sources.warehouse import Warehouse

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class JobResult(NamedTuple):
    """A job's output schema, collected rows and executed plan."""

    columns: list[tuple[str, str]]
    rows: list[Row]
    plan: str


def day(number: int) -> date:
    """Return the run date for the given day of March 2025."""
    return date(2025, 3, number)


def arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the schema of a history table.

    ``row_id`` defaults to the row index, ``dwh_date`` to ``day(1)``, and other columns to null.
    """
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(
        [{"row_id": n, "dwh_date": day(1), **row} for n, row in enumerate(rows)], schema
    )


def write_table(path: Path, table_name: str, rows: Sequence[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table_name, rows), path)


def write_landing_files(root: Path, run_date: date, **files: str) -> None:
    """Write CSV files to the run date's landing directory. ``files`` maps export names to CSV content."""
    run_dir = root / f"{run_date:%Y%m%d}"
    run_dir.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (run_dir / f"{name}.csv").write_bytes(content.encode())


def make_history_df(
    spark: SparkSession, table_name: str, rows: Sequence[dict]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(table_name, rows))


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each history table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run DuckDB SQL that may use the shared macros and views."""
    with connect(data_dir) as connection:
        return connection.execute(build_standalone_sql(sql)).fetchall()


def expected_rows(data_dir: str, statement_name: str) -> list[tuple]:
    """Run the named reference SQL statement and return its rows."""
    return query_duckdb(data_dir, statement_files()[statement_name].read_text())


def sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples, sorted by non-float values first and then by rounded float values."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [f"{value:.6g}" for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def collect_tables(warehouse: Warehouse) -> dict[str, list[tuple]]:
    """Return the sorted rows of every warehouse table, keyed by table name."""
    tables = [
        table
        for namespace in warehouse.namespaces()
        for table in warehouse.tables(namespace)
    ]
    return {str(table): sort_rows(table.read()) for table in tables}


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(
                left, right, rel_tol=tolerance, abs_tol=tolerance
            )
        return left == right

    actual_sorted = sort_rows(actual)
    expected_sorted = sort_rows(expected)
    for left, right in zip(actual_sorted, expected_sorted):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_sorted) == len(
        expected_sorted
    ), f"{len(actual_sorted)} rows instead of {len(expected_sorted)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on ``df``, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_scalable(plan: str) -> None:
    """Assert that the plan has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan), plan


def session_with(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Create a new session on the same SparkContext with the given config overrides."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


@contextmanager
def task_figures(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Collect task metrics for the Spark jobs run inside the block.

    On exit, the yielded dict holds total ``shuffled_rows`` and per-task maxima ``peak_bytes`` and ``most_rows_fetched``.
    """
    sc, tag = spark.sparkContext, uuid4().hex
    summary = {"shuffled_rows": 0, "peak_bytes": 0, "most_rows_fetched": 0}
    sc.addJobTag(tag)
    try:
        yield summary
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty(60_000)
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    task_metrics = [
        stage_tasks.apply(i).taskMetrics()
        for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}
        for stage_tasks in [jvm_sc.statusStore().taskList(stage_id, 0, 10_000)]
        for i in range(stage_tasks.size())
    ]
    assert task_metrics
    for metrics in (option.get() for option in task_metrics if option.isDefined()):
        summary["shuffled_rows"] += metrics.shuffleWriteMetrics().recordsWritten()
        summary["peak_bytes"] = max(
            summary["peak_bytes"], metrics.peakExecutionMemory()
        )
        summary["most_rows_fetched"] = max(
            summary["most_rows_fetched"], metrics.shuffleReadMetrics().recordsRead()
        )
