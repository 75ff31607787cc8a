"""Change history for corrections that upserts overwrite in production.

Rows are first deduplicated to the latest record per key and run date, so window partition
size is bounded by the number of run dates, however many duplicates a key has.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hooplake.functions.dates import RUN_DATE
from hooplake.operators.latest import RECENCY_COLUMNS, get_latest_per_key
from hooplake.plans.current import LINE_KEY, line_stat_columns
from hooplake.plans.entities import PLAYER
from hooplake.plans.layers import PROD
from hooplake.sources.exports import BOX_SCORE_COUNTS
from hooplake.sources.history import read_table
from hooplake.sources.warehouse import Warehouse

TRACKED_PLAYER_COLUMNS = (
    "first_name",
    "last_name",
    "birth_date",
    "home_country",
    "height_inches",
    "weight_pound",
    "playing_positions",
)


def find_stat_corrections(player_statistics: DataFrame) -> DataFrame:
    """Return one row per box-score line, run date and stat that changed since the previous version."""
    # Packing the counts into an array cuts their shuffle size to a quarter of the raw strings.
    minutes, *counts = line_stat_columns().values()
    stats_struct = F.struct(minutes.alias("minutes"), F.array(*counts).alias("counts"))
    stats_df = player_statistics.select(
        *LINE_KEY, *RECENCY_COLUMNS, stats_struct.alias("new")
    )
    versions_df = get_latest_per_key(stats_df, [*LINE_KEY, RUN_DATE], deal_out=True)
    line_window = Window.partitionBy(*LINE_KEY).orderBy(RUN_DATE)
    changed_df = versions_df.withColumns(
        {
            "previous_date": F.lag(RUN_DATE).over(line_window),
            "old": F.lag("new").over(line_window),
        }
    ).filter("old != new")

    def get_stat_values(side: str) -> Column:
        return F.concat(
            F.array(f"{side}.minutes"), F.col(f"{side}.counts").cast("array<double>")
        ).alias(f"{side}_value")

    zipped_stats = F.arrays_zip(
        F.lit(["numminutes", *BOX_SCORE_COUNTS]).alias("column_name"),
        get_stat_values("old"),
        get_stat_values("new"),
    )
    return (
        changed_df.select(
            "personid", "gameid", RUN_DATE, "previous_date", F.inline(zipped_stats)
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select(
            "personid",
            "gameid",
            RUN_DATE,
            "column_name",
            "previous_date",
            "old_value",
            "new_value",
        )
    )


def build_player_history(players: DataFrame) -> DataFrame:
    """Build the SCD Type 2 player history. Each version is valid from its run date until the next version's."""
    daily_df = PLAYER.stage(
        get_latest_per_key(players, ["personid", RUN_DATE], deal_out=True)
    )
    player_window = Window.partitionBy("player_number").orderBy(RUN_DATE)
    tracked = F.struct(*TRACKED_PLAYER_COLUMNS)
    flagged_df = daily_df.withColumn(
        "is_repeat", tracked.eqNullSafe(F.lag(tracked).over(player_window))
    )
    return flagged_df.filter(~F.col("is_repeat")).select(
        "player_number",
        F.row_number().over(player_window).alias("version_no"),
        *TRACKED_PLAYER_COLUMNS,
        F.col(RUN_DATE).alias("valid_from"),
        F.lead(RUN_DATE).over(player_window).alias("valid_to"),
    )


def box_score_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every box-score stat corrected by a later export, with its old and new values.

    Stats are compared numerically, so redelivered lines and formatting-only changes produce no rows.
    """
    return find_stat_corrections(read_table(spark, data_dir, "player_statistics"))


def player_version_history(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write every version of each player with its validity period (SCD Type 2).

    The production player table keeps only the latest version. ``valid_from`` is inclusive; ``valid_to`` is
    exclusive and null for the current version.
    """
    target = Warehouse(spark, warehouse).table(f"{PROD}.player_version")
    target.replace(
        build_player_history(read_table(spark, data_dir, "players")), partition_by=None
    )
    return target.read()
