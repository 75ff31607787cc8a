"""The raw layer: landed CSV data stored as unmodified strings, with a run date column added."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.functions.dates import RUN_DATE, parse_run_date
from hooplake.functions.nulls import total
from hooplake.operators.shapes import (
    create_empty_df,
    quoted,
    select_string_columns,
    union_all,
)
from hooplake.plans.layers import RAW
from hooplake.session import run_concurrently
from hooplake.sources.exports import EXPORT_NAMES, PLAYER_STATISTICS, PLAYERS
from hooplake.sources.history import read_table
from hooplake.sources.landing import STANDARD_CSV, Landing
from hooplake.sources.records import (
    export_records,
    land_records,
    landed_dates,
    parse_records,
    filter_by_file_name,
    filter_records,
)
from hooplake.sources.scratch import create_work_folder
from hooplake.sources.warehouse import Table, Warehouse

COLUMN_SUMMARY_SCHEMA = (
    "table_name string, column_name string, row_count bigint, filled_count bigint, "
    "total_chars bigint, dwh_date date"
)


def read_export(landing: Landing, day: date, name: str) -> DataFrame:
    """Read a landed export as strings and add the run date column."""
    return landing.read(day, name).withColumn(RUN_DATE, F.lit(day))


def load_raw(
    run_date: date | str,
    name: str,
    landing: Landing,
    target: Table,
    resume: bool = False,
) -> Table:
    """Overwrite ``target``, including its schema and earlier dates, with the export ``name`` for a run date.

    With ``resume``, the load is skipped if the table was already loaded from the same file.
    """
    day = parse_run_date(run_date)
    landing.require(day, [name])
    export = landing.export(day, name)
    origin = f"{export} ({export.stamp()}) read with {dict(landing.csv_options)}"
    if not (resume and target.came_from(origin)):
        target.replace(read_export(landing, day, name), run_dates=[day], origin=origin)
    return target


def load_raw_layer(
    run_date: date | str,
    landing: Landing,
    warehouse: Warehouse,
    export_names: Sequence[str] = EXPORT_NAMES,
    resume: bool = False,
) -> list[Table]:
    """Load the named exports for a run date concurrently. Nothing is loaded if any export is missing."""
    day = parse_run_date(run_date)
    landing.require(day, export_names)
    tasks = [
        partial(load_raw, day, name, landing, warehouse.table(f"{RAW}.{name}"), resume)
        for name in export_names
    ]
    return run_concurrently(warehouse.spark, tasks)


def summarize_columns(table: Table, run_date: date) -> DataFrame:
    """Return one row per string column of a raw table, with its row, non-null and total character counts."""
    raw_df = table.read()
    summaries = [
        F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(name.lower()).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count(quoted(name)).alias("filled_count"),
            total(F.length(quoted(name))).alias("total_chars"),
            F.lit(run_date).alias(RUN_DATE),
        )
        for name in raw_df.columns
        if name != RUN_DATE
    ]
    return raw_df.agg(F.array(*summaries).alias("columns")).select(F.inline("columns"))


def raw_load_player_statistics(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load the latest landed box-score file as a raw table and return its known columns.

    All values remain strings, so no data is lost before staging. The table is fully overwritten.
    """
    name = PLAYER_STATISTICS.name
    records = read_table(spark, data_dir, "landing_records")
    target = Warehouse(spark, warehouse).table(f"{RAW}.{name}")
    if latest_dates := landed_dates(records, [name])[-1:]:
        load_raw(
            latest_dates[0],
            name,
            land_records(filter_records(records, latest_dates, [name])),
            target,
        )
    return select_string_columns(
        target.read_or_empty(f"{RUN_DATE} date"), [*PLAYER_STATISTICS.columns, RUN_DATE]
    )


def raw_load_all_tables(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load the five files of the latest complete delivery and profile all their columns.

    Table schemas follow the CSV headers, including any new columns. Each output row reports one column's
    non-null count and total character count.
    """
    records = read_table(spark, data_dir, "landing_records")
    latest_dates = landed_dates(records)[-1:]
    if not latest_dates:
        return create_empty_df(spark, COLUMN_SUMMARY_SCHEMA)
    tables = load_raw_layer(
        latest_dates[0],
        land_records(filter_records(records, latest_dates)),
        Warehouse(spark, warehouse),
    )
    return union_all(summarize_columns(table, latest_dates[0]) for table in tables)


def raw_load_multiline(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Reload player files for all run dates with standard CSV quoting, preserving names with newlines or quotes.

    The daily load splits names that contain a line break and does not unescape doubled quotes. This table
    has one row per record instead, each parsed using the header of its source file.
    """
    records = read_table(spark, data_dir, "landing_records")
    player_records = export_records(filter_by_file_name(records, PLAYERS.name))
    target = Warehouse(spark, warehouse).table(f"{RAW}.PlayersReloaded")
    with create_work_folder(spark) as folder:
        parsed_df = parse_records(player_records, folder, STANDARD_CSV)
        target.replace(
            select_string_columns(
                parsed_df, list(dict.fromkeys([*PLAYERS.columns, *parsed_df.columns]))
            )
        )
    return select_string_columns(target.read(), [*PLAYERS.columns, RUN_DATE])
