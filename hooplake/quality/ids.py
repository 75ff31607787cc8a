"""Detect inconsistently formatted numeric ids.

Keys are hashes of the exact string, so ``17``, `` 17``, ``0017`` and ``17.0`` become four different players,
games or teams. Non-canonical formats typically come from files that have passed through a spreadsheet.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hooplake.functions.dates import RUN_DATE
from hooplake.operators.shapes import union_all, with_columns_no_pushdown
from hooplake.sources.history import read_table

ID_COLUMNS = {
    "player_statistics": ("personid", "gameid", "teamid"),
    "games": ("gameid", "hometeamid", "awayteamid"),
    "players": ("personid",),
    "team_statistics": ("teamid", "gameid"),
    "team_histories": ("teamid",),
}
# Matches an integer with optional surrounding spaces, leading zeros and an all-zero fractional part.
NUMERIC_ID_PATTERN = r"\A *0*([1-9][0-9]*|0)(?:\.0+)? *\z"


def find_noncanonical_ids(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each non-canonical numeric id, with row counts for both the variant and its canonical form."""
    variants = (
        raw.unpivot(RUN_DATE, list(columns), "column_name", "id_text")
        .groupBy("column_name", "id_text")
        .agg(F.count("*").alias("row_count"), F.min(RUN_DATE).alias("first_seen"))
    )
    normalized = with_columns_no_pushdown(
        variants, plain_id=F.regexp_extract("id_text", NUMERIC_ID_PATTERN, 1)
    )
    is_canonical = F.col("id_text") == F.col("plain_id")
    # This window runs over aggregated data, with one row per variant of an id.
    canonical_count = F.sum(F.when(is_canonical, F.col("row_count"))).over(
        Window.partitionBy("column_name", "plain_id")
    )
    return (
        normalized.filter("plain_id != ''")
        .withColumn("plain_row_count", F.zeroifnull(canonical_count))
        .filter(~is_canonical)
        .select(
            "column_name",
            "id_text",
            "plain_id",
            "row_count",
            "plain_row_count",
            "first_seen",
        )
    )


def id_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List padded and decimal-formatted id variants, each of which hashes to a separate key."""
    return union_all(
        find_noncanonical_ids(read_table(spark, data_dir, name), columns).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, columns in ID_COLUMNS.items()
    )
