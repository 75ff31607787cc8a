"""Player usage rates: each player's share of team plays while on court."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hooplake.functions.nulls import or_zero
from hooplake.operators.joins import lookup_join
from hooplake.plans.current import (
    CurrentSnapshot,
    appearances,
    explode_home_away,
    decided_games,
)
from hooplake.sources.scratch import materialize

PLAYERS_ON_COURT = 5
# Fraction of free throws that end a play.
FREE_THROW_WEIGHT = 0.44
MIN_DIVISOR = 0.001


def compute_usage_rates(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Compute usage rate, rebound rate, assist rate and true shooting per player, season and team.

    The exports have no lineup data, so the share of a game's events that occurred while a player was on
    court is assumed to be proportional to their minutes.
    """
    team_game_keys = ["gameid", "teamid"]
    shot_attempts = or_zero("fieldgoalsattempted") + FREE_THROW_WEIGHT * or_zero(
        "freethrowsattempted"
    )
    player_stats = materialize(
        appearances(lines).select(
            *team_game_keys,
            "personid",
            "minutes",
            shot_attempts.alias("shots"),
            (shot_attempts + or_zero("turnovers")).alias("plays"),
            (or_zero("reboundsdefensive") + or_zero("reboundsoffensive")).alias(
                "rebounds"
            ),
            or_zero("fieldgoalsmade").alias("baskets"),
            or_zero("assists").alias("assists"),
            or_zero("points").alias("points"),
        )
    )
    team_totals = (
        player_stats.groupBy(*team_game_keys)
        .agg(
            *[
                F.sum(name).alias(f"side_{name}")
                for name in ("minutes", "plays", "rebounds", "baskets")
            ]
        )
        .join(
            explode_home_away(decided_games(games)).select(*team_game_keys, "season"),
            team_game_keys,
        )
        .withColumn(
            "game_rebounds", F.sum("side_rebounds").over(Window.partitionBy("gameid"))
        )
    )
    on_court_share = PLAYERS_ON_COURT * (F.col("minutes") / F.col("side_minutes"))

    def compute_rate(stat_col: str, opportunities: Column) -> Column:
        return F.when(
            F.sum(opportunities) > MIN_DIVISOR, F.sum(stat_col) / F.sum(opportunities)
        )

    return (
        lookup_join(player_stats, team_totals, team_game_keys, "inner")
        .groupBy("personid", "season", "teamid")
        .agg(
            F.count("*").alias("games_played"),
            compute_rate("plays", on_court_share * F.col("side_plays")).alias(
                "usage_rate"
            ),
            compute_rate("rebounds", on_court_share * F.col("game_rebounds")).alias(
                "rebound_rate"
            ),
            compute_rate(
                "assists", on_court_share * F.col("side_baskets") - F.col("baskets")
            ).alias("assist_rate"),
            compute_rate("points", 2 * F.col("shots")).alias("true_shooting"),
        )
    )


def player_usage_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's usage, rebound and assist rates per season and team.

    Unlike per-game stats, these rates are independent of playing time and team pace.
    """
    snapshot = CurrentSnapshot(spark, data_dir)
    return compute_usage_rates(snapshot.lines, snapshot.games)
