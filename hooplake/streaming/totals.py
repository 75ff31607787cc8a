"""Incremental aggregates in which a correction retracts and replaces the row it supersedes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.functions.casts import as_count, as_date, positive_or_null
from hooplake.functions.dates import RUN_DATE, week_start
from hooplake.functions.nulls import or_zero
from hooplake.operators.joins import estimate_broadcast_bytes, lookup_join
from hooplake.operators.latest import RECENCY_COLUMNS
from hooplake.plans.current import LINE_KEY
from hooplake.plans.entities import is_win
from hooplake.plans.layers import LIVE
from hooplake.plans.newest import prepare_log, upsert_rows
from hooplake.sources.history import stream_table
from hooplake.sources.scratch import materialize_with_metrics, create_work_folder
from hooplake.sources.warehouse import Table, Warehouse
from hooplake.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

PLAYER_TOTALS_SCHEMA = "personid string, row_count bigint, wins bigint, points bigint, assists bigint, last_update date"
WEEKLY_ATTENDANCE_SCHEMA = (
    "week_start date, gametype string, row_count bigint, attendance bigint"
)


def run_totals_stream(
    df: DataFrame,
    key_columns: Sequence[str],
    group_by: Sequence[str],
    measures: Sequence[str],
    target: Table,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Maintain ``row_count``, summed ``measures`` and ``last_update`` per group, over the latest row for each key.

    A log table stores those rows. Each batch adds newer rows, retracts the ones they supersede,
    and upserts only the affected groups. A group that becomes empty remains with a ``row_count`` of 0.
    """
    log_table = target.warehouse.table(f"{target}_rows")
    aggs = [F.sum(name).alias(name) for name in ("row_count", *measures)] + [
        F.max("last_update").alias("last_update")
    ]

    def to_deltas(changed_df: DataFrame, sign: int) -> DataFrame:
        return changed_df.select(
            *group_by,
            F.lit(sign).alias("row_count"),
            *[(sign * or_zero(name)).alias(name) for name in measures],
            F.col(RUN_DATE).alias("last_update"),
        )

    def apply_batch(batch_df: DataFrame, batch_label: str) -> None:
        with create_work_folder(target.spark) as folder:
            revision = prepare_log(
                batch_df, log_table, key_columns, folder, origin=batch_label
            )
            # Commit the totals first: once the log is committed, a replayed batch finds no changes.
            if not target.came_from(batch_label):
                updates_df = (
                    to_deltas(revision.added, 1)
                    .union(to_deltas(revision.superseded, -1))
                    .groupBy(*group_by)
                    .agg(*aggs)
                )
                if target.exists():
                    deltas_df, metrics = materialize_with_metrics(
                        updates_df, folder, bytes=estimate_broadcast_bytes(group_by)
                    )
                    existing_df = lookup_join(
                        target.read(),
                        deltas_df.select(*group_by),
                        group_by,
                        "left_semi",
                        True,
                        metrics["bytes"],
                    )
                    updates_df = (
                        deltas_df.unionByName(existing_df).groupBy(*group_by).agg(*aggs)
                    )
                upsert_rows(
                    updates_df, target, group_by, batch_label, partition_by=None
                )
        revision.publish()

    columns = dict.fromkeys([*key_columns, *group_by, *measures, *RECENCY_COLUMNS])
    run_stream(df.select(*columns), target.warehouse, str(target), apply_batch, pace)


def run_player_totals_stream(
    player_statistics: DataFrame, target: Table, pace: TriggerConfig = AVAILABLE_NOW
) -> None:
    """Maintain each player's line count and total wins, points and assists."""
    measures = {
        "wins": is_win().cast("int"),
        "points": as_count("points"),
        "assists": as_count("assists"),
    }
    lines_df = player_statistics.withColumns(measures)
    run_totals_stream(lines_df, LINE_KEY, ["personid"], list(measures), target, pace)


def run_weekly_attendance_stream(
    games: DataFrame, target: Table, pace: TriggerConfig = AVAILABLE_NOW
) -> None:
    """Maintain game counts and attendance by week and game type. Undated games are grouped under a null week."""
    games_df = games.withColumns(
        {
            "week_start": week_start(as_date("gamedate")),
            "attendance": positive_or_null(as_count("attendance")),
        }
    )
    run_totals_stream(
        games_df, ["gameid"], ["week_start", "gametype"], ["attendance"], target, pace
    )


def stream_player_totals(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain career totals per player, counting only the latest version of each box-score line.

    Redelivered lines are not double-counted, and a correction can lower a total.
    """
    target = Warehouse(spark, warehouse).table(f"{LIVE}.player_total")
    run_player_totals_stream(
        stream_table(spark, data_dir, "player_statistics", pace.files_per_batch),
        target,
        pace,
    )
    return target.read_or_empty(PLAYER_TOTALS_SCHEMA).withColumnRenamed(
        "row_count", "line_count"
    )


def stream_weekly_attendance(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain weekly game counts and attendance, handling games that arrive late or move to another week.

    Weeks start on Monday and are based on the game date, not the delivery date.
    """
    target = Warehouse(spark, warehouse).table(f"{LIVE}.weekly_attendance")
    run_weekly_attendance_stream(
        stream_table(spark, data_dir, "games", pace.files_per_batch), target, pace
    )
    return (
        target.read_or_empty(WEEKLY_ATTENDANCE_SCHEMA)
        .filter("week_start IS NOT NULL AND row_count > 0")
        .selectExpr(
            "week_start",
            "gametype",
            "row_count AS game_count",
            "attendance AS total_attendance",
        )
    )
