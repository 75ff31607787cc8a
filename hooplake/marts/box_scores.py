"""Denormalized box score table that serves most queries without a join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.marts.teams import get_latest_team_names
from hooplake.operators.joins import lookup_join
from hooplake.operators.latest import COUNT_FIRST_SETTING
from hooplake.plans.current import CurrentSnapshot
from hooplake.plans.layers import MART
from hooplake.session import with_settings
from hooplake.sources.history import read_table
from hooplake.sources.warehouse import Warehouse


def denormalize_lines(
    lines: DataFrame, games: DataFrame, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Join each current box score line to its game, both teams and player, with nulls where unmatched.

    Team names are joined to games first, so the much larger lines table needs two joins instead of four.
    The first of these does not shuffle lines that are already partitioned by game.
    """
    game_details = games.selectExpr(
        "gameid",
        "season",
        "game_date",
        "gametype AS game_type",
        "hometeamid",
        "awayteamid",
    )
    for side in ("home", "away"):
        team_names = teams.selectExpr(
            f"team_number AS {side}teamid", f"team_name AS {side}_team_name"
        )
        game_details = lookup_join(game_details, team_names, f"{side}teamid").drop(
            f"{side}teamid"
        )
    player_details = players.select(
        "personid", "full_name", "home_country", "playing_positions"
    )
    return lookup_join(
        lookup_join(lines, game_details, "gameid", in_place=True),
        player_details,
        "personid",
    ).select(
        "personid",
        *game_details.columns,
        *player_details.drop("personid").columns,
        "is_win",
        F.col("minutes").alias("played_minutes"),
        "points",
        "assists",
    )


def box_score_wide(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write box score lines with their game, player and both teams, partitioned by season.

    The table has exactly one row per current line, so aggregations do not double count.
    """
    # Count-first deduplication takes a single shuffle by game, which the join to games reuses.
    snapshot = CurrentSnapshot(
        with_settings(spark, {COUNT_FIRST_SETTING: "true"}), data_dir
    )
    teams = get_latest_team_names(
        read_table(spark, data_dir, "team_statistics"), snapshot.games
    )
    target = Warehouse(spark, warehouse).table(f"{MART}.box_score")
    target.replace(
        denormalize_lines(snapshot.lines, snapshot.games, snapshot.players, teams),
        partition_by="season",
    )
    return target.read()
