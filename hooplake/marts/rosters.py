"""Roster history, derived from box score lines because the exports contain no rosters."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hooplake.operators.joins import lookup_join
from hooplake.plans.current import (
    PLACEHOLDER_IDS,
    CurrentSnapshot,
    appearances,
    explode_home_away,
)


def compute_team_stints(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Group each player's consecutive game days with one team into stints. Rejoining a team starts a new stint.

    Each date takes the team from its highest game ID, so a player's window partition has one row per date.
    Lines whose team did not play in the game are dropped, so a mistyped team ID is not treated as a transfer.
    """
    team_games = (
        explode_home_away(games)
        .filter(F.isnotnull("game_date"))
        .select("gameid", "teamid", "game_date")
    )
    player_days = (
        lookup_join(appearances(lines), team_games, ["gameid", "teamid"], "inner")
        .filter(~F.col("personid").isin(*PLACEHOLDER_IDS))
        .groupBy("personid", "game_date")
        .agg(F.max_by("teamid", "gameid").alias("teamid"))
    )
    player_window = Window.partitionBy("personid").orderBy("game_date")
    team_changed = ~F.col("teamid").eqNullSafe(F.lag("teamid").over(player_window))
    return (
        player_days.withColumn("moved", team_changed)
        .withColumn("stint_no", F.count_if("moved").over(player_window))
        .groupBy("personid", "stint_no", "teamid")
        .agg(
            F.min("game_date").alias("first_game"),
            F.max("game_date").alias("last_game"),
            F.count("*").alias("game_days"),
        )
    )


def player_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each player's successive team stints with their first and last game dates."""
    snapshot = CurrentSnapshot(spark, data_dir)
    return compute_team_stints(snapshot.lines, snapshot.games)
