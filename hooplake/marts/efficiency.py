"""Team offensive and defensive efficiency, measured per possession to adjust for pace."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hooplake.functions.nulls import total
from hooplake.operators.groups import group_without_partial_aggregation
from hooplake.plans.current import CurrentSnapshot, explode_home_away, decided_games

# Fraction of free throws that end a possession in the standard box score estimate.
POSSESSIONS_PER_FREE_THROW = 0.44
SUMMED_COUNTS = (
    "fieldgoalsattempted",
    "fieldgoalsmade",
    "threepointersmade",
    "freethrowsattempted",
    "reboundsoffensive",
    "reboundsdefensive",
    "turnovers",
)


def _ratio_of_sums(numerator: Column | str, denominator: Column | str) -> Column:
    return F.when(F.sum(denominator) > 0, F.sum(numerator) / F.sum(denominator))


def compute_efficiency(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Compute pace, points for and against per 100 possessions, and the four factors per team and season.

    Only decided games with box score lines for both teams are included. A game's possessions are the mean of
    both teams' estimates: field goal attempts + turnovers + weighted free throw attempts - offensive rebounds.
    """
    team_totals = group_without_partial_aggregation(lines, "gameid", "teamid").agg(
        *[total(name).alias(name) for name in SUMMED_COUNTS]
    )
    (
        fg_attempts,
        fg_made,
        threes_made,
        ft_attempts,
        off_rebounds,
        def_rebounds,
        turnovers,
    ) = map(F.col, SUMMED_COUNTS)
    possessions = (
        fg_attempts
        + turnovers
        - off_rebounds
        + POSSESSIONS_PER_FREE_THROW * ft_attempts
    )
    game_window = Window.partitionBy("gameid")
    team_games = (
        explode_home_away(decided_games(games))
        .join(team_totals, ["gameid", "teamid"])
        .withColumns(
            {
                "sides": F.count("*").over(game_window),
                "pace": F.avg(possessions).over(game_window),
                "own_misses": off_rebounds
                + F.sum(def_rebounds).over(game_window)
                - def_rebounds,
            }
        )
        .filter("sides = 2")
    )
    return team_games.groupBy("season", "teamid").agg(
        F.count("*").alias("games_played"),
        F.avg("pace").alias("pace"),
        (100 * _ratio_of_sums("scored", "pace")).alias("offensive_rating"),
        (100 * _ratio_of_sums("conceded", "pace")).alias("defensive_rating"),
        _ratio_of_sums(fg_made + threes_made / 2, fg_attempts).alias(
            "effective_field_goal_share"
        ),
        _ratio_of_sums(turnovers, "pace").alias("turnover_share"),
        _ratio_of_sums(off_rebounds, "own_misses").alias("offensive_rebound_share"),
        _ratio_of_sums(ft_attempts, fg_attempts).alias("free_throw_rate"),
    )


def team_season_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's pace, offensive and defensive ratings and four factors per season.

    Ratings are points per 100 possessions. The four factors are shooting, turnovers, offensive rebounds and
    free throws.
    """
    snapshot = CurrentSnapshot(spark, data_dir)
    return compute_efficiency(snapshot.lines, snapshot.games)
