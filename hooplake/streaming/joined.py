"""An incremental join of box-score lines to games that applies corrections from both sides.

A stream-stream join is append-only, so it cannot retract a row whose game was corrected.
Instead, each side keeps a log of its rows, and each micro-batch's changes on one side are
joined to the other side.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.functions.casts import as_count, as_date
from hooplake.functions.dates import RUN_DATE
from hooplake.operators.joins import lookup_join
from hooplake.operators.latest import RECENCY_COLUMNS
from hooplake.plans.current import LINE_KEY
from hooplake.plans.layers import LIVE
from hooplake.plans.newest import (
    PendingRevision,
    upsert_latest,
    prepare_log,
    upsert_rows,
)
from hooplake.session import run_concurrently
from hooplake.sources.history import stream_table
from hooplake.sources.scratch import create_work_folder
from hooplake.sources.warehouse import Table, Warehouse
from hooplake.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

GAME_RECENCY = {RUN_DATE: "game_run_date", "row_id": "game_row_id"}
JOINED_SCHEMA = "personid string, gameid string, points int, dwh_date date, game_date date, game_type string, game_run_date date"


def run_line_game_join_stream(
    player_statistics: DataFrame,
    games: DataFrame,
    target: Table,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Maintain an inner join of the latest lines and games. Unmatched lines stay in state until their game arrives."""
    warehouse = target.warehouse
    line_log = warehouse.table(f"{target}_lines")
    game_log = warehouse.table(f"{target}_games")
    lines_df = player_statistics.select(
        *LINE_KEY, as_count("points").alias("points"), *RECENCY_COLUMNS
    )
    games_df = games.select(
        "gameid",
        as_date("gamedate").alias("game_date"),
        F.col("gametype").alias("game_type"),
        *RECENCY_COLUMNS,
    )

    def apply_batch(batch_df: DataFrame, batch_label: str) -> None:
        new_lines_df = batch_df.filter("is_line").select(*lines_df.columns)
        new_games_df = batch_df.filter("NOT is_line").select(*games_df.columns)
        with create_work_folder(target.spark) as folder:
            tasks = [
                partial(
                    prepare_log,
                    new_lines_df,
                    line_log,
                    LINE_KEY,
                    folder,
                    origin=batch_label,
                ),
                partial(
                    prepare_log,
                    new_games_df,
                    game_log,
                    ["gameid"],
                    folder,
                    origin=batch_label,
                ),
            ]
            line_revision, game_revision = run_concurrently(target.spark, tasks)
            if target.exists():
                recency_columns = [*RECENCY_COLUMNS, *GAME_RECENCY.values()]
                upsert_latest(
                    _join_changed_rows(line_revision, game_revision),
                    target,
                    LINE_KEY,
                    recency_columns,
                    batch_label,
                )
            else:
                upsert_rows(
                    _join_lines_to_games(line_revision.added, game_revision.added),
                    target,
                    LINE_KEY,
                    batch_label,
                )
        # Commit the logs last: once they are committed, a replayed batch finds no changes to propagate.
        line_revision.publish()
        game_revision.publish()

    # Union both sides into one stream so that they share a checkpoint and never write concurrently.
    combined_df = lines_df.withColumn("is_line", F.lit(True)).unionByName(
        games_df.withColumn("is_line", F.lit(False)), allowMissingColumns=True
    )
    run_stream(combined_df, warehouse, str(target), apply_batch, trigger)


def _join_lines_to_games(lines_df: DataFrame, games_df: DataFrame) -> DataFrame:
    return lookup_join(
        lines_df, games_df.withColumnsRenamed(GAME_RECENCY), "gameid", "inner"
    )


def _join_changed_rows(
    line_revision: PendingRevision, game_revision: PendingRevision
) -> DataFrame:
    """Join the rows added on each side to the latest matching rows on the other side."""

    def get_latest_matches(
        revision: PendingRevision, changed_df: DataFrame
    ) -> DataFrame:
        return revision.newest(changed_df.select("gameid").distinct())

    line_updates_df = _join_lines_to_games(
        line_revision.added, get_latest_matches(game_revision, line_revision.added)
    )
    game_updates_df = _join_lines_to_games(
        get_latest_matches(line_revision, game_revision.added), game_revision.added
    )
    return line_updates_df.unionByName(game_updates_df)


def stream_lines_with_games(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Join the line and game streams, handling any arrival order and later corrections.

    The result has the latest row for each line whose game has arrived, with the run dates of both sides.
    """
    target = Warehouse(spark, warehouse).table(f"{LIVE}.line_with_game")
    streams = [
        stream_table(spark, data_dir, name, trigger.files_per_batch)
        for name in ("player_statistics", "games")
    ]
    run_line_game_join_stream(*streams, target, trigger)
    joined_df = target.read_or_empty(JOINED_SCHEMA).withColumnRenamed(
        RUN_DATE, "line_run_date"
    )
    return joined_df.select(
        "personid",
        "gameid",
        "points",
        "line_run_date",
        "game_date",
        "game_type",
        "game_run_date",
    )
