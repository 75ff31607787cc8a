"""Readers for the Parquet history tables: raw rows, landing records and run requests across all run dates.

Each table is ``<data_dir>/<name>.parquet``: one file, a folder of files or a folder partitioned by run date.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.functions.dates import RUN_DATE
from hooplake.sources.exports import EXPORTS, Export
from hooplake.sources.files import Location

# Partition column of the subfolders that the archive writes when appending to a table.
BATCH_FOLDER = "_batch"


def _history_schema(export: Export) -> str:
    fields = ["row_id bigint"] if export.numbered else []
    fields += [f"{name} string" for name in export.columns]
    return ", ".join([*fields, f"{RUN_DATE} date"])


SCHEMAS = {
    **{export.history: _history_schema(export) for export in EXPORTS},
    "landing_records": "row_id bigint, file_path string, header_line string, record_text string",
    "run_requests": "request_id bigint, requested_at timestamp, date_text string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data folder."""
    return f"{data_dir}/{name}.parquet"


def _reader_options(name: str) -> dict[str, bool]:
    """Use partition discovery for tables with a run date, and recursive file lookup for the others."""
    return {"recursiveFileLookup": RUN_DATE not in SCHEMAS[name]}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, so that no file is opened for schema inference."""
    reader = spark.read.schema(SCHEMAS[name]).options(**_reader_options(name))
    return reader.parquet(table_path(data_dir, name)).drop(BATCH_FOLDER)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a stream that picks up newly added files."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxFilesPerTrigger=files_per_batch, **_reader_options(name)
    )
    if Location.of(spark, table_path(data_dir, name)).is_file():
        # The file stream source requires a folder or a glob, so match the single file with a glob.
        return reader.parquet(f"{data_dir}/{name}[.]parquet")
    return reader.parquet(table_path(data_dir, name)).drop(BATCH_FOLDER)


def latest_run_date(df: DataFrame) -> Column:
    """Return the latest run date as a literal column, or null if there is none."""
    return F.lit(df.agg(F.max(RUN_DATE)).first()[0]).cast("date")


def run_dates(df: DataFrame) -> list[date]:
    """Return the distinct run dates, oldest first. Collects at most one row per calendar day."""
    return sorted(row[RUN_DATE] for row in df.select(RUN_DATE).distinct().collect())
