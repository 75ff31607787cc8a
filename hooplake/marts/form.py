"""Rolling and cumulative player statistics.

The placeholder player ID is a skewed key with a line in every game, so a player's games are not assumed
to fit in one task; see :func:`hooplake.operators.sequences.with_running_sums`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.functions.nulls import or_zero
from hooplake.operators.sequences import with_running_sums
from hooplake.plans.current import CurrentSnapshot, dated_appearances

FORM_GAMES = 10
GAME_ORDER = ("game_date", "gameid")


def compute_rolling_form(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Compute the game number, ten-game rolling scoring average and career points for each dated appearance."""
    player_games = dated_appearances(lines, games).select(
        "personid", *GAME_ORDER, "points"
    )
    running_totals = with_running_sums(
        player_games,
        ["personid"],
        GAME_ORDER,
        so_far={"game_no": F.lit(1), "career_points": or_zero("points")},
        recent={
            "recent_points": or_zero("points"),
            "recent_games": F.isnotnull("points").cast("int"),
        },
        span=FORM_GAMES,
    )
    form_points = F.try_divide("recent_points", "recent_games").alias("form_points")
    return running_totals.select(
        "personid",
        "gameid",
        "game_date",
        "game_no",
        "points",
        form_points,
        "career_points",
    )


def compute_win_streaks(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Count each player's win streaks and find the longest, breaking ties by earliest start.

    Wins with the same cumulative loss count belong to the same streak (gaps and islands).
    """
    player_games = dated_appearances(lines, games).select(
        "personid", *GAME_ORDER, "is_win"
    )
    win_date = F.when(F.col("is_win"), F.col("game_date"))
    streaks = (
        with_running_sums(
            player_games,
            ["personid"],
            GAME_ORDER,
            {"losses": (~F.col("is_win")).cast("int")},
        )
        .groupBy("personid", "losses")
        .agg(
            F.count(win_date).alias("wins"),
            F.min(win_date).alias("start_date"),
            F.max(win_date).alias("end_date"),
        )
    )
    longest = F.max(F.struct("wins", -F.col("losses"), "start_date", "end_date"))
    return streaks.groupBy("personid").agg(
        F.count_if(F.col("wins") > 0).alias("streak_count"),
        longest["wins"].alias("longest_streak"),
        longest["start_date"].alias("start_date"),
        longest["end_date"].alias("end_date"),
    )


def player_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's ten-game rolling scoring average and cumulative career points by game.

    One row per dated appearance, sequenced by date and game ID. No row depends on later games.
    """
    snapshot = CurrentSnapshot(spark, data_dir)
    return compute_rolling_form(snapshot.lines, snapshot.games)


def player_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's longest win streak.

    Streaks can span seasons and are not broken by games the player missed.
    """
    snapshot = CurrentSnapshot(spark, data_dir)
    return compute_win_streaks(snapshot.lines, snapshot.games)
