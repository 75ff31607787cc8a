"""Player totals and averages by season, career, position and age."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hooplake.functions.casts import positive_or_null
from hooplake.functions.dates import age_on
from hooplake.functions.nulls import or_zero, total
from hooplake.operators.groups import group_without_partial_aggregation
from hooplake.operators.joins import lookup_join
from hooplake.plans.current import (
    REGULAR_SEASON,
    CurrentSnapshot,
    appearances,
    dated_appearances,
)

STANDARD_MINUTES = 36
DOUBLE_FIGURES = 10
QUALIFYING_GAMES = 10
LEADERBOARD_SIZE = 10


def per_36(stat_col: str) -> Column:
    """Aggregate a stat to a rate per 36 minutes played, or null if the group has no minutes."""
    return F.try_divide(
        STANDARD_MINUTES * total(stat_col).cast("double"), F.sum("minutes")
    )


def _total_rebounds() -> Column:
    return or_zero("reboundsdefensive") + or_zero("reboundsoffensive")


def _shooting_accuracy(shot_type: str) -> Column:
    """Return the ratio of shots made to attempted, using only rows where both are non-null."""
    made = F.col(f"{shot_type}made")
    attempted = F.col(f"{shot_type}attempted")
    total_attempts = F.sum(F.when(made.isNotNull(), attempted))
    return F.when(
        total_attempts > 0, F.sum(F.when(attempted.isNotNull(), made)) / total_attempts
    )


def compute_season_totals(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Aggregate appearances into totals and shooting accuracy per player and season."""
    return group_without_partial_aggregation(
        dated_appearances(lines, games), "personid", "season"
    ).agg(
        F.count("*").alias("games_played"),
        F.count_if("is_win").alias("wins"),
        F.sum("minutes").alias("total_minutes"),
        total("points").alias("points"),
        total("assists").alias("assists"),
        F.sum(_total_rebounds()).alias("rebounds"),
        _shooting_accuracy("fieldgoals").alias("field_goal_share"),
        _shooting_accuracy("threepointers").alias("three_point_share"),
    )


def compute_career_stats(
    players: DataFrame, lines: DataFrame, games: DataFrame
) -> DataFrame:
    """Compute career stats for each current player, including those with no appearances."""
    categories = [
        *map(or_zero, ("points", "assists", "blocks", "steals")),
        _total_rebounds(),
    ]
    double_figure_count = sum(
        (stat >= DOUBLE_FIGURES).cast("int") for stat in categories
    )
    game_dates = games.select("gameid", "game_date").hint("shuffle_hash")
    totals = group_without_partial_aggregation(
        lookup_join(appearances(lines), game_dates, "gameid"), "personid"
    ).agg(
        F.count("*").alias("games_played"),
        F.sum("points").alias("points"),
        F.max("points").alias("best_points"),
        F.count_if(double_figure_count >= 2).alias("double_doubles"),
        F.count_if(double_figure_count >= 3).alias("triple_doubles"),
        F.min("game_date").alias("first_game"),
        F.max("game_date").alias("last_game"),
    )
    return (
        players.select("personid", "full_name")
        .join(totals, "personid", "left")
        .fillna(0, ["games_played", "points", "double_doubles", "triple_doubles"])
    )


def rank_scoring_leaders(
    lines: DataFrame, games: DataFrame, players: DataFrame
) -> DataFrame:
    """The ten best places in points per game of each regular season; all who tie for one stay."""
    player_games = dated_appearances(lines, games).filter(
        (F.col("gametype") == REGULAR_SEASON) & F.col("points").isNotNull()
    )
    qualified = (
        group_without_partial_aggregation(player_games, "season", "personid")
        .agg(
            F.count("*").alias("games_played"), F.avg("points").alias("points_per_game")
        )
        .filter(F.col("games_played") >= QUALIFYING_GAMES)
    )
    # Spark applies the rank limit per task before the shuffle, so no task receives an entire season.
    rank = F.rank().over(
        Window.partitionBy("season").orderBy(F.desc("points_per_game"))
    )
    leaders = qualified.withColumn("place", rank).filter(
        F.col("place") <= LEADERBOARD_SIZE
    )
    return leaders.join(
        players.select("personid", "full_name"), "personid", "left"
    ).select(
        "season", "personid", "full_name", "games_played", "points_per_game", "place"
    )


def summarize_positions_by_country(players: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute average height, average weight and per-36-minute stats by position list and home country."""
    player_totals = group_without_partial_aggregation(
        appearances(lines), "personid"
    ).agg(*[F.sum(name).alias(name) for name in ("minutes", "points", "assists")])
    return (
        lookup_join(players, player_totals.hint("shuffle_hash"), "personid")
        .groupBy("playing_positions", "home_country")
        .agg(
            F.count("*").alias("player_count"),
            F.avg(positive_or_null("height_cm")).alias("avg_height_cm"),
            F.avg(positive_or_null("weight_kg")).alias("avg_weight_kg"),
            total("minutes").alias("total_minutes"),
            per_36("points").alias("points_per_36"),
            per_36("assists").alias("assists_per_36"),
        )
    )


def compute_age_curve(
    lines: DataFrame, games: DataFrame, players: DataFrame
) -> DataFrame:
    """Aggregate minutes and scoring by player age, in completed years on the game date."""
    player_games = dated_appearances(lines, games).filter(F.col("points").isNotNull())
    return (
        lookup_join(
            player_games, players.select("personid", "birth_date"), "personid", "inner"
        )
        .filter(F.col("birth_date") <= F.col("game_date"))
        .groupBy(age_on(F.col("game_date"), F.col("birth_date")).alias("age"))
        .agg(
            F.count("*").alias("appearances"),
            F.count_distinct("personid").alias("player_count"),
            F.avg("minutes").alias("avg_minutes"),
            per_36("points").alias("points_per_36"),
        )
    )


def player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's box score totals and shooting accuracy per season.

    Includes only appearances in dated games, with corrections applied. Null stats add nothing to the totals.
    """
    snapshot = CurrentSnapshot(spark, data_dir)
    return compute_season_totals(snapshot.lines, snapshot.games)


def player_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career totals, career-high points and double-doubles for every registered player.

    A double-double is ten or more in two of points, assists, blocks, steals and rebounds; a triple-double
    requires three.
    """
    snapshot = CurrentSnapshot(spark, data_dir)
    return compute_career_stats(snapshot.players, snapshot.lines, snapshot.games)


def season_scoring_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the ten best scorers per game of each regular season, among those with ten games.

    All leagues are ranked together. A scorer who is not registered still ranks, without a name.
    """
    snapshot = CurrentSnapshot(spark, data_dir)
    return rank_scoring_leaders(snapshot.lines, snapshot.games, snapshot.players)


def position_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare height, weight and per-36-minute stats across playing positions and home countries.

    Height and weight averages count each player once; rates are weighted by minutes played.
    """
    snapshot = CurrentSnapshot(spark, data_dir)
    return summarize_positions_by_country(snapshot.players, snapshot.lines)


def scoring_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report playing time and scoring by player age.

    One row per age on the game date. Placeholder birth dates are used as is and show up as implausible ages.
    """
    snapshot = CurrentSnapshot(spark, data_dir)
    return compute_age_curve(snapshot.lines, snapshot.games, snapshot.players)
