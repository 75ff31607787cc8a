"""Data quality checks on raw string columns."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.functions.casts import as_count, as_date, as_flag, as_number
from hooplake.functions.dates import RUN_DATE
from hooplake.functions.nulls import total
from hooplake.operators.shapes import union_all
from hooplake.plans.entities import POSITION_TEXT, WIN_TEXT
from hooplake.sources.exports import BOX_SCORE_COUNTS, EXPORTS, POSITIONS
from hooplake.sources.history import read_table

ColumnParser = Callable[[Column | str], Column]

# The parser that staging applies to each raw column it does not keep as a string.
COLUMN_PARSERS: dict[str, dict[str, ColumnParser]] = {
    "player_statistics": {
        "numminutes": as_number,
        **dict.fromkeys(BOX_SCORE_COUNTS, as_count),
    },
    "games": {"gamedate": as_date, "attendance": as_count},
    "players": {
        "birthdate": as_date,
        "height": as_number,
        "bodyweight": as_number,
        **dict.fromkeys(POSITIONS, as_flag),
    },
}
# Raw flag columns that staging treats as true only on an exact string match.
EXACT_FLAGS = {
    "player_statistics": (("win",), WIN_TEXT),
    "players": (POSITIONS, POSITION_TEXT),
}


def value_counts(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences (``rows``) of each value (``text``) per column and run date.

    All columns share one scan, and counts are partially aggregated before the shuffle.
    """
    unpivoted = raw_df.select(
        RUN_DATE, F.posexplode(F.array(*columns)).alias("position", "text")
    )
    counts = unpivoted.groupBy("position", RUN_DATE, "text").agg(
        F.count("*").alias("rows")
    )
    return counts.withColumn(
        "column_name", F.lit(list(columns))[F.col("position")]
    ).drop("position")


def profile_columns(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the null count, exact distinct count, maximum length and mode per column and run date."""
    is_not_null = F.col("text").isNotNull()
    most_frequent = F.min(
        F.when(is_not_null, F.struct((-F.col("rows")).alias("rarity"), "text"))
    )
    return (
        value_counts(raw_df, columns)
        .groupBy("column_name", RUN_DATE)
        .agg(
            F.sum("rows").alias("row_count"),
            total(F.when(~is_not_null, F.col("rows"))).alias("null_count"),
            F.count("text").alias("distinct_count"),
            F.max(F.length("text")).alias("max_length"),
            most_frequent["text"].alias("top_value"),
            F.coalesce(-most_frequent["rarity"], F.lit(0)).alias("top_count"),
        )
    )


def count_cast_failures(
    raw_df: DataFrame, parsers: Mapping[str, ColumnParser]
) -> DataFrame:
    """Count failed and truncated casts per column and run date, parsing only distinct values."""
    is_failed = is_truncated = F.lit(False)
    for parser in dict.fromkeys(parsers.values()):
        uses_parser = F.col("column_name").isin(
            [name for name in parsers if parsers[name] is parser]
        )
        is_failed = is_failed | (
            uses_parser & F.col("text").isNotNull() & parser("text").isNull()
        )
        if parser is as_count:
            is_truncated = uses_parser & (as_count("text") != as_number("text"))
    return (
        value_counts(raw_df, list(parsers))
        .groupBy("column_name", RUN_DATE)
        .agg(
            F.sum("rows").alias("row_count"),
            total(F.when(F.col("text").isNull(), F.col("rows"))).alias("null_count"),
            total(F.when(is_failed, F.col("rows"))).alias("failed_count"),
            total(F.when(is_truncated, F.col("rows"))).alias("truncated_count"),
            F.min(F.when(is_failed, F.col("text"))).alias("first_failed"),
        )
    )


def find_noncanonical_flags(
    raw_df: DataFrame, columns: Sequence[str], canonical_value: str
) -> DataFrame:
    """Return the values that parse as true or as the number 1 but differ from ``canonical_value``."""
    unpivoted = raw_df.unpivot(
        ["row_id", RUN_DATE], list(columns), "column_name", "raw_value"
    )
    is_truthy = as_flag("raw_value") | (as_number("raw_value") == 1)
    return unpivoted.filter((F.col("raw_value") != canonical_value) & is_truthy).select(
        "row_id",
        "column_name",
        "raw_value",
        as_flag("raw_value").alias("as_flag"),
        RUN_DATE,
    )


def _union_table_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in reports.items()
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column of the five raw tables per run date, to detect broken exports.

    All metrics are exact. Ties for ``top_value`` resolve to the smallest value.
    """
    columns = {export.history: export.columns for export in EXPORTS}
    return _union_table_reports(
        {
            name: profile_columns(read_table(spark, data_dir, name), columns[name])
            for name in columns
        }
    )


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values that staging casts to null or truncates, per column and run date.

    Staging never fails on an invalid value, so this report exposes the data loss. ``first_failed`` gives an example.
    """
    return _union_table_reports(
        {
            name: count_cast_failures(
                read_table(spark, data_dir, name), COLUMN_PARSERS[name]
            )
            for name in COLUMN_PARSERS
        }
    )


def flag_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the win and position flags that staging misses because they use a non-canonical true value.

    Returns one row per raw cell, such as a ``win`` of ``1.0`` or a ``guard`` of ``true``.
    """
    return _union_table_reports(
        {
            name: find_noncanonical_flags(
                read_table(spark, data_dir, name), *EXACT_FLAGS[name]
            )
            for name in EXACT_FLAGS
        }
    )
