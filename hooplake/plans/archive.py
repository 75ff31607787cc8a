"""Archive every delivery. The raw layer holds only the latest, so audits and reports read history tables.

Each call appends one batch to a table. The batch is written to a temporary folder with a manifest of its sources,
then moved into place once complete. Batches are immutable, and retrying an interrupted call appends only what is
missing. Columns outside the known schema are stored too; read a table with ``mergeSchema`` to see them.
"""

import json
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.errors import InvalidDefinitionError
from hooplake.functions.dates import RUN_DATE
from hooplake.operators.joins import lookup_join
from hooplake.operators.sequences import with_running_sums
from hooplake.operators.shapes import select_string_columns, union_all
from hooplake.session import run_concurrently
from hooplake.sources.exports import EXPORT_NAMES, EXPORTS, Export
from hooplake.sources.files import Location, WorkFolder
from hooplake.sources.history import BATCH_FOLDER, read_table, table_path
from hooplake.sources.landing import Landing
from hooplake.sources.records import export_records, parse_records, filter_by_file_name
from hooplake.sources.scratch import materialize, create_work_folder
from hooplake.sources.warehouse import Warehouse

SOURCES_MANIFEST = "_sources.json"
LOG_WATERMARK_PREFIX = "landing log up to row "


class _AppendOnlyTable:
    """An append-only table in the data folder, written in batches."""

    def __init__(self, spark: SparkSession, history_dir: str, name: str):
        self._spark = spark
        self._history_dir = history_dir
        self._name = name
        self._folder = Location.of(spark, table_path(history_dir, name))
        self._batches = self._folder.names(f"{BATCH_FOLDER}=*")
        if self._folder.is_file() or self._folder.names("[!_.]*"):
            raise InvalidDefinitionError(
                f"{self._folder} is not kept in batches, so nothing can be added to it"
            )
        self._folder.make_folder()

    def sources(self) -> set[str]:
        """Return the sources listed in the batch manifests."""
        return {
            source
            for batch in self._batches
            for source in json.loads(
                (self._folder / batch / SOURCES_MANIFEST).read_text()
            )
        }

    def last_row_id(self) -> int:
        return (
            read_table(self._spark, self._history_dir, self._name)
            .agg(F.zeroifnull(F.max("row_id")))
            .first()[0]
        )

    def add(self, df: DataFrame, sources: list[str]) -> None:
        with WorkFolder(Location.of(self._spark, self._history_dir)) as folder:
            df.write.parquet(
                str(folder / "batch"),
                partitionBy=RUN_DATE if RUN_DATE in df.columns else None,
            )
            (folder / "batch" / SOURCES_MANIFEST).publish_text(json.dumps(sources))
            (folder / "batch").move_to(
                self._folder / f"{BATCH_FOLDER}={len(self._batches) + 1}"
            )


def archive_exports(landing: Landing, history_dir: str) -> dict[str, list[date]]:
    """Append newly landed files to the history tables and return their run dates by table.

    Files are ordered by arrival time, and the parts of a file by name. A file that has been redelivered
    or has grown is appended again in full, so that its rows supersede the earlier ones.
    """
    tasks = [
        partial(_archive_files, export, landing, history_dir) for export in EXPORTS
    ]
    return {
        export.history: days
        for export, days in zip(EXPORTS, run_concurrently(landing.spark, tasks))
    }


def archive_records(records: DataFrame, history_dir: str) -> None:
    """Append new landing log records to the history tables, in log order."""
    last_id = records.agg(F.max("row_id")).first()[0]
    tasks = [
        partial(_archive_records, export, records, last_id, history_dir)
        for export in EXPORTS
    ]
    run_concurrently(records.sparkSession, tasks)


def append_to_landing_log(landing: Landing, history_dir: str) -> list[date]:
    """Append new files to the landing log without parsing them, and return their run dates.

    Every line after a header becomes one record, as in the daily load.
    """
    spark = landing.spark
    table = _AppendOnlyTable(landing.spark, history_dir, "landing_records")
    if not (new_files := _find_new_files(landing, EXPORT_NAMES, table)):
        return []

    def read_lines(file_index: int, day: date, name: str) -> DataFrame:
        text_df = spark.read.text(
            str(landing.export(day, name)), recursiveFileLookup=True
        )
        path = F.lit(f"landing/{day:%Y%m%d}/{name}.csv").alias("file_path")
        return text_df.select(
            "value",
            path,
            F.col("_metadata.file_path").alias("part"),
            *_row_position_columns(file_index),
        )

    with create_work_folder(spark) as folder:
        lines_df = materialize(
            union_all(
                read_lines(file_index, *file)
                for file_index, file in enumerate(new_files.values())
            ),
            folder,
        )
        line_key = F.struct("_split", "_count", "value")
        first_splits_df = lines_df.filter("_split.file_block_start = 0")
        headers_df = materialize(
            first_splits_df.groupBy("part").agg(F.min(line_key).alias("header")), folder
        )
        records = _assign_row_ids(
            lookup_join(lines_df, headers_df, "part").filter(
                line_key != F.col("header")
            ),
            table.last_row_id(),
        )
        columns = [
            "row_id",
            "file_path",
            "header.value AS header_line",
            "value AS record_text",
        ]
        table.add(records.selectExpr(*columns), list(new_files))
    return sorted({day for day, _ in new_files.values()})


def _find_new_files(
    landing: Landing, names: tuple[str, ...], table: _AppendOnlyTable
) -> dict[str, tuple[date, str]]:
    """Return the run date and name of each export not yet in the table, keyed by fingerprint, in arrival order."""
    files = {
        (day, name): landing.export(day, name)
        for name in names
        for day in landing.dates_with(name)
    }
    sorted_files = sorted(files, key=lambda file: (files[file].modified(), file))
    files_by_fingerprint = {
        f"{day} {name} {files[day, name].stamp()}": (day, name)
        for day, name in sorted_files
    }
    archived = table.sources()
    return {
        fingerprint: file
        for fingerprint, file in files_by_fingerprint.items()
        if fingerprint not in archived
    }


def _archive_files(export: Export, landing: Landing, history_dir: str) -> list[date]:
    table = _AppendOnlyTable(landing.spark, history_dir, export.history)
    if not (new_files := _find_new_files(landing, (export.name,), table)):
        return []
    df = union_all(
        _normalize_columns(
            landing.read(day, name, *_row_position_columns(file_index)).withColumn(
                RUN_DATE, F.lit(day)
            ),
            export,
        )
        for file_index, (day, name) in enumerate(new_files.values())
    )
    with create_work_folder(landing.spark) as folder:
        if export.numbered:
            df = _assign_row_ids(materialize(df, folder), table.last_row_id())
        table.add(df.drop("_split", "_count"), list(new_files))
    return sorted(day for day, _ in new_files.values())


def _archive_records(
    export: Export, records: DataFrame, last_id: int | None, history_dir: str
) -> None:
    table = _AppendOnlyTable(records.sparkSession, history_dir, export.history)
    if not all(source.startswith(LOG_WATERMARK_PREFIX) for source in table.sources()):
        raise InvalidDefinitionError(
            f"{export.history} is built from landed files, and the log would repeat their rows"
        )
    watermark = max(
        (int(source.removeprefix(LOG_WATERMARK_PREFIX)) for source in table.sources()),
        default=None,
    )
    if last_id in (None, watermark):
        return
    new_records_df = records.filter(
        (F.col("row_id") <= last_id)
        & (watermark is None or F.col("row_id") > watermark)
    )
    with create_work_folder(records.sparkSession) as folder:
        parsed_df = parse_records(
            export_records(filter_by_file_name(new_records_df, export.name)),
            folder,
            place="_landed",
        )
        df = _normalize_columns(parsed_df, export)
        if export.numbered:
            df = with_running_sums(
                materialize(df, folder), [], ["_landed"], {"row_id": F.lit(1)}
            )
            df = df.withColumn("row_id", F.col("row_id") + table.last_row_id())
        table.add(df.drop("_landed"), [f"{LOG_WATERMARK_PREFIX}{last_id}"])


def _normalize_columns(df: DataFrame, export: Export) -> DataFrame:
    """Select the export's known columns, then any extras, in lowercase. Rename a source ``row_id`` to avoid a collision."""
    df = df.withColumnRenamed("row_id", "delivered_row_id")
    return select_string_columns(
        df, list(dict.fromkeys([*export.columns, *map(str.lower, df.columns)]))
    )


def _row_position_columns(file_index: int) -> list[Column]:
    """Return columns for a row's file and input split (``_split``) and its order within that split (``_count``)."""
    split = F.struct(
        F.lit(file_index).alias("turn"),
        "_metadata.file_path",
        "_metadata.file_block_start",
    )
    return [split.alias("_split"), F.monotonically_increasing_id().alias("_count")]


def _assign_row_ids(df: DataFrame, last_id: int) -> DataFrame:
    """Add a sequential ``row_id`` in file order, starting after ``last_id``. Only one row per split is sorted."""
    splits_df = df.groupBy("_split").agg(
        F.count("*").alias("size"), F.max("_count").alias("last_count")
    )
    split_ends_df = with_running_sums(splits_df, [], ["_split"], {"end": F.col("size")})
    offsets_df = split_ends_df.select(
        "_split", (last_id + F.col("end") - F.col("last_count")).alias("_offset")
    )
    return (
        lookup_join(df, offsets_df, "_split")
        .withColumn("row_id", F.col("_count") + F.col("_offset"))
        .drop("_offset")
    )


def archive_landed_exports(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build history tables from all landed files, and return the row count and row ID range per table and run date.

    This rebuilds the input of the audits and reports from the landing log alone, under ``_history``.
    Row IDs follow log order, so a late-arriving export has higher IDs than one with a later run date.
    """
    history_dir = str(Warehouse(spark, warehouse).root / "_history")
    archive_records(read_table(spark, data_dir, "landing_records"), history_dir)
    history_df = union_all(
        read_table(spark, history_dir, export.history).withColumn(
            "table_name", F.lit(export.history)
        )
        for export in EXPORTS
    )
    return history_df.groupBy("table_name", RUN_DATE).agg(
        F.count("*").alias("row_count"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
    )
