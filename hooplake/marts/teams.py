"""Current and point-in-time team names, and league standings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.functions.casts import as_count
from hooplake.functions.dates import RUN_DATE
from hooplake.functions.keys import surrogate_key
from hooplake.functions.nulls import nulls_last
from hooplake.operators.joins import lookup_join
from hooplake.operators.sequences import with_rank
from hooplake.plans.current import (
    REGULAR_SEASON,
    CurrentSnapshot,
    explode_home_away,
    decided_games,
)
from hooplake.plans.layers import MART
from hooplake.sources.history import read_table
from hooplake.sources.warehouse import Warehouse


def get_latest_team_names(team_statistics: DataFrame, games: DataFrame) -> DataFrame:
    """Return one row per team with the name from its most recent game and its number of distinct names."""
    valid_stats = team_statistics.filter(F.col("teamid").isNotNull())
    team_names = (
        lookup_join(valid_stats, games.select("gameid", "game_date"), "gameid")
        .groupBy("teamid", "teamname", "teamcity")
        .agg(F.max(F.struct("game_date", RUN_DATE)).alias("last_use"))
        .select("teamid", "teamname", "teamcity", "last_use.*")
    )
    sort_key = nulls_last(
        -F.unix_date("game_date"), -F.unix_date(RUN_DATE), "teamname", "teamcity"
    )
    latest = F.min_by(F.struct("teamname", "teamcity", "game_date"), sort_key)
    return team_names.groupBy(F.col("teamid").alias("team_number")).agg(
        surrogate_key("teamid").alias("team_id"),
        latest["teamname"].alias("team_name"),
        latest["teamcity"].alias("team_city"),
        latest["game_date"].alias("last_game_date"),
        F.count("*").alias("name_count"),
    )


def get_latest_eras(team_histories: DataFrame) -> DataFrame:
    """Return each team's distinct eras from that team's latest run date."""
    latest_run_dates = team_histories.groupBy("teamid").agg(
        F.max(RUN_DATE).alias(RUN_DATE)
    )
    return (
        lookup_join(team_histories, latest_run_dates, ["teamid", RUN_DATE], "left_semi")
        .select(
            "teamid",
            as_count("seasonfounded").alias("first_season"),
            as_count("seasonactivetill").alias("last_season"),
            F.col("teamname").alias("team_name"),
            F.col("teamcity").alias("team_city"),
            "league",
        )
        .distinct()
    )


def resolve_game_team_names(games: DataFrame, team_histories: DataFrame) -> DataFrame:
    """Return both teams of each current game with the name, city and league of the era covering its season.

    Eras are deduplicated to one per team and season first, so the join to games cannot fan out.
    """
    team_games = explode_home_away(games).select("gameid", "side", "teamid", "season")
    team_seasons = team_games.select("teamid", "season").distinct()
    era_cols = ["team_name", "team_city", "league"]
    sort_key = nulls_last(-F.col("first_season").cast("bigint"), *era_cols)
    eras = (
        lookup_join(get_latest_eras(team_histories), team_seasons, "teamid", "inner")
        .filter(
            F.col("season").between(
                F.col("first_season"), F.coalesce("last_season", "season")
            )
        )
        .groupBy("teamid", "season")
        .agg(F.min_by(F.struct(*era_cols), sort_key).alias("era"))
    )
    return lookup_join(team_games, eras, ["teamid", "season"]).select(
        *team_games.columns, "era.*"
    )


def get_latest_leagues(team_histories: DataFrame) -> DataFrame:
    """Return each team's ``league`` from that team's latest run date, breaking ties by the smallest value."""
    sort_key = nulls_last(-F.unix_date(RUN_DATE), "league")
    return team_histories.groupBy("teamid").agg(
        F.min_by("league", sort_key).alias("league")
    )


def compute_standings(games: DataFrame, team_histories: DataFrame) -> DataFrame:
    """Compute each team's regular-season record and league rank per season."""
    records = (
        explode_home_away(
            decided_games(games).filter(F.col("gametype") == REGULAR_SEASON)
        )
        .groupBy("season", "teamid")
        .agg(
            F.count_if(F.col("margin") > 0).alias("wins"),
            F.count_if(F.col("margin") < 0).alias("losses"),
            F.sum("scored").alias("points_for"),
            F.sum("conceded").alias("points_against"),
        )
    )
    win_share = F.col("wins") / (F.col("wins") + F.col("losses"))
    standings = records.join(
        get_latest_leagues(team_histories), "teamid", "left"
    ).select(
        "season",
        "teamid",
        "league",
        "wins",
        "losses",
        "points_for",
        "points_against",
        win_share.alias("win_share"),
    )
    return with_rank(standings, ["season", "league"], "win_share")


def team_current_name(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the team dimension table, with one row per team key and the team's latest name.

    The name comes from the team's most recent game, not the most recently ingested record.
    """
    teams = get_latest_team_names(
        read_table(spark, data_dir, "team_statistics"),
        CurrentSnapshot(spark, data_dir).games,
    )
    target = Warehouse(spark, warehouse).table(f"{MART}.team")
    target.replace(teams, partition_by=None)
    return target.read()


def team_name_at_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, city and league of both teams in every game, as of that game's season.

    If eras overlap, the one with the latest start is used. If none covers the season, all three are null.
    """
    return resolve_game_team_names(
        CurrentSnapshot(spark, data_dir).games,
        read_table(spark, data_dir, "team_histories"),
    )


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by regular-season win percentage within each league and season.

    Tied teams share a rank, and teams without a league are ranked together.
    """
    return compute_standings(
        CurrentSnapshot(spark, data_dir).games,
        read_table(spark, data_dir, "team_histories"),
    )
