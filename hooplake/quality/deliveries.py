"""Pre-load data quality checks on landed files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hooplake.functions.dates import RUN_DATE
from hooplake.operators.shapes import with_columns_no_pushdown
from hooplake.plans.layers import QUARANTINE
from hooplake.sources.exports import EXPORT_NAMES
from hooplake.sources.history import read_table
from hooplake.sources.records import export_files, export_records
from hooplake.sources.scratch import materialize
from hooplake.sources.warehouse import Warehouse

# Matches an entire double-quoted field with no embedded quotes.
QUOTED_FIELD_PATTERN = r'(?<![^,])"[^"]*"(?![^,])'


def build_delivery_calendar(records: DataFrame) -> DataFrame:
    """Return the record count for each expected file and date, from the first delivery to the last."""
    files = materialize(export_files(records))
    expected = (
        files.agg(F.sequence(F.min(RUN_DATE), F.max(RUN_DATE)).alias("days"))
        .select(F.explode("days").alias(RUN_DATE))
        .withColumn("table_name", F.explode(F.lit(list(EXPORT_NAMES))))
    )
    prior_window = (
        Window.partitionBy("table_name")
        .orderBy(RUN_DATE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_file_count = F.count("record_count").over(Window.partitionBy(RUN_DATE))
    return expected.join(files, [RUN_DATE, "table_name"], "left").select(
        RUN_DATE,
        "table_name",
        F.coalesce("record_count", F.lit(0)).alias("record_count"),
        F.last("record_count", ignorenulls=True)
        .over(prior_window)
        .alias("previous_count"),
        (daily_file_count == len(EXPORT_NAMES)).alias("is_complete"),
    )


def detect_header_changes(records: DataFrame) -> DataFrame:
    """Return the columns added, dropped, reordered or changed in case since each file's previous delivery."""
    files = export_records(
        records.groupBy("file_path", "header_line")
        .agg(F.min("row_id").alias("row_id"))
        .groupBy("file_path")
        .agg(F.split(F.min_by("header_line", "row_id"), ",").alias("new_header"))
    )
    previous_header = F.lag("new_header").over(
        Window.partitionBy("table_name").orderBy(RUN_DATE)
    )
    lowercased = {
        version: F.transform(f"{version}_header", lambda name: F.lower(name))
        for version in ("old", "new")
    }
    columns = files.withColumn("old_header", previous_header).withColumn(
        "column_name", F.explode(F.array_union(lowercased["old"], lowercased["new"]))
    )
    for version, names in lowercased.items():
        position = F.nullifzero(F.array_position(names, F.col("column_name"))).cast(
            "int"
        )
        original_name = F.element_at(f"{version}_header", position)
        columns = columns.withColumns(
            {f"{version}_name": original_name, f"{version}_position": position}
        )
    change_type = (
        F.when(F.col("old_name").isNull(), "added")
        .when(F.col("new_name").isNull(), "dropped")
        .when(F.col("old_position") != F.col("new_position"), "moved")
        .when(F.col("old_name") != F.col("new_name"), "recased")
    )
    return columns.select(
        "table_name",
        RUN_DATE,
        "column_name",
        change_type.alias("change_type"),
        "old_name",
        "old_position",
        "new_name",
        "new_position",
    ).filter(F.col("change_type").isNotNull())


def find_malformed_records(records: DataFrame) -> DataFrame:
    """Return the export records that the lenient CSV reader would skip, split, misparse, pad or truncate."""
    text = F.col("record_text")
    # After blanking quoted fields, a well-formed record has no quotes and every comma is a delimiter.
    stripped = F.when(
        text.contains('"'), F.regexp_replace(text, QUOTED_FIELD_PATTERN, "")
    ).otherwise(text)
    actual_count = _comma_count("bare") + 1
    expected_count = _comma_count("header_line") + 1
    problem = (
        F.when(F.trim(text) == "", "blank")
        .when(text.contains("\n") | text.contains("\r"), "line_break")
        .when(F.col("bare").contains('"'), "inner_quote")
        .when(actual_count < expected_count, "short")
        .when(actual_count > expected_count, "long")
    )
    malformed = with_columns_no_pushdown(
        records.withColumn("bare", stripped), problem=problem
    ).filter(F.isnotnull("problem"))
    field_count = F.when(F.col("problem").isin("short", "long"), actual_count).alias(
        "field_count"
    )
    return export_records(malformed).select(
        "row_id", "file_path", "problem", field_count, "record_text"
    )


def _comma_count(column: str) -> Column:
    return F.octet_length(column) - F.octet_length(F.replace(column, F.lit(",")))


def landing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the five files landed each day, with current and previous record counts.

    Days with no files are included, so missing files and drops in volume can be investigated before the
    load runs.
    """
    return build_delivery_calendar(read_table(spark, data_dir, "landing_records"))


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header changes between deliveries, which the raw load silently accepts.

    Returns one row per file and changed column. Dropped columns matter most, since staging fills them with
    nulls.
    """
    return detect_header_changes(read_table(spark, data_dir, "landing_records"))


def landing_malformed_records(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Quarantine landed records that are malformed CSV, with the reason for each.

    ``problem`` is the first match among ``blank``, ``line_break``, ``inner_quote``, ``short`` and
    ``long``.
    """
    target = Warehouse(spark, warehouse).table(f"{QUARANTINE}.landing_record")
    target.replace(
        find_malformed_records(read_table(spark, data_dir, "landing_records")),
        partition_by=None,
    )
    return target.read()
