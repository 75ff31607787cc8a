"""The teammate graph, which links players who were on the same team in a game."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.operators.graph import connected_components, find_nearest_sources
from hooplake.plans.current import PLACEHOLDER_IDS, CurrentSnapshot

ROSTER_KEY = ("gameid", "teamid")
STAR_POINTS = 50


def _filter_player_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~F.col("personid").isin(*PLACEHOLDER_IDS))


def find_teammate_components(lines: DataFrame) -> DataFrame:
    """Label each player with the smallest id and the size of their connected component."""
    return connected_components(_filter_player_lines(lines), "personid", ROSTER_KEY)


def compute_distance_from_stars(lines: DataFrame) -> DataFrame:
    """Compute each player's shortest-path distance to a player who scored at least fifty points in a game."""
    lines = _filter_player_lines(lines).withColumn(
        "is_star", F.col("points") >= STAR_POINTS
    )
    return find_nearest_sources(
        lines, "personid", ROSTER_KEY, "is_star"
    ).withColumnRenamed("source", "nearest_star")


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group players into the connected components of the teammate graph.

    A small isolated component usually indicates a misspelled team or game id.
    """
    return find_teammate_components(CurrentSnapshot(spark, data_dir).lines)


def teammate_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's degrees of separation from the nearest fifty-point scorer.

    The scorers themselves are at distance 0, and ties go to the smallest id. Both the distance and the
    nearest scorer are null if no scorer is reachable.
    """
    return compute_distance_from_stars(CurrentSnapshot(spark, data_dir).lines)
