"""The landing log: one row per CSV record received, with its file's path and header."""

from collections.abc import Mapping, Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hooplake.errors import Refusal
from hooplake.functions.casts import as_date
from hooplake.functions.dates import RUN_DATE
from hooplake.operators.joins import estimate_broadcast_bytes, lookup_join
from hooplake.operators.shapes import with_columns_no_pushdown
from hooplake.sources.exports import EXPORT_NAMES
from hooplake.sources.files import Location, WorkFolder
from hooplake.sources.landing import HEADER_FOLDER, LENIENT_CSV, Landing
from hooplake.sources.scratch import materialize_with_metrics, create_work_folder

EXPORT_PATH_PATTERN = rf"\Alanding/(?!0000)[0-9]{{8}}/({'|'.join(EXPORT_NAMES)})\.csv\z"
HEADER_FIELD_PATTERN = r',("(?:""|[^"])*+"|[^,]*)'
MAX_COLUMNS = 1_000
LINE_BREAK_PATTERN = r"[\r\n]"
NON_BLANK_PATTERN = r"[^\x00-\x20]"


def with_export_metadata(records: DataFrame) -> DataFrame:
    """Add the ``table_name`` and run date parsed from ``file_path``; both are null for an unrecognized path."""
    path = F.col("file_path")
    # In an export's path, yyyymmdd starts at the ninth character.
    iso_date = F.concat_ws(
        "-", path.substr(9, 4), path.substr(13, 2), path.substr(15, 2)
    )
    table_name = F.substring_index(F.substring_index(path, "/", -1), ".", 1)
    dated = with_columns_no_pushdown(
        records,
        **{RUN_DATE: F.when(path.rlike(EXPORT_PATH_PATTERN), as_date(iso_date))},
    )
    return dated.withColumn(
        "table_name", F.when(F.col(RUN_DATE).isNotNull(), table_name)
    )


def export_records(records: DataFrame) -> DataFrame:
    """Return the records from export files, with their ``table_name`` and run date."""
    return with_export_metadata(records).filter(F.col(RUN_DATE).isNotNull())


def export_files(records: DataFrame) -> DataFrame:
    """Return one row per export file, with its ``table_name``, run date and ``record_count``."""
    files = records.groupBy("file_path").agg(F.count("*").alias("record_count"))
    return export_records(files).drop("file_path")


def landed_dates(records: DataFrame, names: Sequence[str] = EXPORT_NAMES) -> list[date]:
    """Return the run dates that have all the given exports, oldest first."""
    files = export_files(records).filter(F.col("table_name").isin(*names))
    complete_dates = (
        files.groupBy(RUN_DATE).count().filter(F.col("count") == len(names))
    )
    return sorted(row[RUN_DATE] for row in complete_dates.collect())


def filter_records(
    records: DataFrame, run_dates: Sequence[date], names: Sequence[str] = EXPORT_NAMES
) -> DataFrame:
    """Filter records to the given run dates and exports, with a predicate that is pushed down to the scan."""
    folders = [run_date.isoformat().replace("-", "") for run_date in run_dates]
    paths = [f"landing/{folder}/{name}.csv" for folder in folders for name in names]
    return records.filter(F.col("file_path").isin(paths))


def filter_by_file_name(records: DataFrame, name: str) -> DataFrame:
    """Return the records from files named ``<name>.csv``, in any folder."""
    return records.filter(F.col("file_path").endswith(f"/{name}.csv"))


def land_records(records: DataFrame, root: str | None = None) -> Landing:
    """Write logged records as CSV exports to a landing folder, by default a temporary one.

    To avoid a single-task bottleneck, each export is a folder with one part file per input
    partition, each starting with its header line. Exports are moved into place once fully
    written, and existing ones are never overwritten. Part files are unordered, so build
    history tables from the log itself, with :func:`~hooplake.plans.archive.archive_records`.
    """
    spark = records.sparkSession
    landing = Landing(spark, root or str(create_work_folder(spark)))
    partition_columns = [RUN_DATE, "table_name", HEADER_FOLDER, "part"]
    is_first_row = (
        F.row_number().over(Window.partitionBy(*partition_columns).orderBy("row_id"))
        == 1
    )
    lines = (
        export_records(records)
        .withColumns(
            {HEADER_FOLDER: F.md5("header_line"), "part": F.spark_partition_id()}
        )
        .withColumn(
            "text",
            F.concat_ws(
                "\n", F.when(is_first_row, F.col("header_line")), "record_text"
            ),
        )
        .sortWithinPartitions(*partition_columns, "row_id")
        .select(*partition_columns, "text")
    )
    with WorkFolder(landing.root) as temp_folder:
        lines.write.partitionBy(*partition_columns).text(str(temp_folder / "exports"))
        for iso_date, date_folder in _list_partitions(
            temp_folder / "exports", RUN_DATE
        ).items():
            run_date = date.fromisoformat(iso_date)
            landing.folder(run_date).make_folder()
            for name, export_folder in _list_partitions(
                date_folder, "table_name"
            ).items():
                with suppress(FileExistsError):
                    export_folder.move_to(landing.export(run_date, name))
    return landing


def _list_partitions(folder: Location, column: str) -> dict[str, Location]:
    return {
        name.removeprefix(f"{column}="): folder / name
        for name in folder.names(f"{column}=*")
    }


def _parse_column_names(header: Column) -> Column:
    """Parse a header into lowercase names. As in Spark's CSV reader, empty and duplicate names get an index suffix."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), F.lower(header)), F.lit(HEADER_FIELD_PATTERN), 1
    )
    names = F.transform(
        fields,
        lambda field: F.replace(
            F.regexp_replace(field, '^"|"$', ""), F.lit('""'), F.lit('"')
        ),
    )

    def make_unique(name: Column, position: Column) -> Column:
        is_duplicate = F.size(names) - F.size(F.array_remove(names, name)) > 1
        suffixed_name = F.concat(F.when(name == "", "_c").otherwise(name), position)
        return F.when(is_duplicate | (name == ""), suffixed_name).otherwise(name)

    return F.transform(names, make_unique)


def parse_records(
    records: DataFrame,
    folder: WorkFolder,
    csv_options: Mapping[str, str] = LENIENT_CSV,
    place: str | None = None,
) -> DataFrame:
    """Parse export records into string columns, using each record's own header line.

    The result has the lowercase header columns followed by the run date, and is readable as long as ``folder``
    exists. If given, ``place`` names an extra sort key column for arrival order. Headers are joined to the
    records, so their number is unlimited, but more than 1,000 distinct column names raise :class:`Refusal`.
    """
    headers, metrics = materialize_with_metrics(
        records.select("header_line")
        .distinct()
        .withColumn("names", _parse_column_names(F.col("header_line"))),
        folder,
        width=F.max(F.size("names")),
        bytes=estimate_broadcast_bytes(["header_line", "names"]),
    )
    exploded = headers.select(
        "header_line", F.posexplode("names").alias("position", "name")
    )
    min_positions = (
        exploded.filter(F.col("name") != RUN_DATE)
        .groupBy("name")
        .agg(F.min("position").alias("first"))
    )
    names = [
        row.name for row in min_positions.orderBy("first", "name").take(MAX_COLUMNS + 1)
    ]
    if len(names) > MAX_COLUMNS:
        raise Refusal(f"the headers name more than {MAX_COLUMNS} different columns")

    is_multiline = csv_options.get("multiLine") == "true"
    lines = (
        F.array("record_text")
        if is_multiline
        else F.split("record_text", LINE_BREAK_PATTERN)
    )
    positions = (
        F.array(*[F.array_position("names", name) - 1 for name in names])
        .cast("array<int>")
        .alias("positions")
    )
    positional_schema = ", ".join(
        f"_{position} string" for position in range(metrics["width"] or 1)
    )
    parsed = (
        lookup_join(
            records,
            headers.select("header_line", positions),
            "header_line",
            measured_bytes=metrics["bytes"],
        )
        .select(
            RUN_DATE,
            "row_id",
            "positions",
            F.posexplode(lines).alias("line_no", "line"),
        )
        .filter(F.col("line").rlike(NON_BLANK_PATTERN))
        .withColumn("fields", F.from_csv("line", positional_schema, dict(csv_options)))
        .withColumn("fields", F.array("fields.*"))
    )
    columns = [
        F.get("fields", F.col("positions")[index]).alias(name)
        for index, name in enumerate(names)
    ]
    return parsed.select(
        *columns,
        RUN_DATE,
        *([F.struct("row_id", "line_no").alias(place)] if place else []),
    )
