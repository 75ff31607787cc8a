"""Least-squares ratings that attribute scoring margins to the teams or players involved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.functions.nulls import total
from hooplake.operators.joins import lookup_join, pinned
from hooplake.operators.linear import SolverProgress, conjugate_gradient
from hooplake.plans.current import (
    CurrentSnapshot,
    appearances,
    explode_home_away,
    decided_games,
)
from hooplake.sources.scratch import materialize

AVERAGE_RATING = 100
# Regularization: treat every team as having tied this many extra games against an average team.
PRIOR_GAMES = 10
RATING_TOLERANCE = 1e-7

GAME_MINUTES = 40
IMPACT_PENALTY = 20
# Relative tolerance: the fraction by which the impact model's loss may exceed its minimum.
LOSS_TOLERANCE = 0.005


def compute_margin_ratings(games: DataFrame) -> DataFrame:
    """Rate each team per season by its scoring margins, adjusted for strength of schedule.

    The strengths solve, for every team, ``(games + 10) * strength = margins + opponents' strengths``.
    """
    team_key = ["season", "teamid"]
    matchups = materialize(
        explode_home_away(decided_games(games))
        .groupBy(*team_key, "opponent")
        .agg(F.count("*").alias("games"), F.sum("margin").alias("margin"))
    )
    totals = matchups.groupBy(team_key).agg(
        F.sum("games").alias("games_played"), F.sum("margin").alias("margin_sum")
    )

    def matvec(strengths: DataFrame) -> DataFrame:
        return join_matchups(strengths).selectExpr(
            "season", "opponent AS teamid", "-games * value AS product"
        )

    def has_converged(progress: SolverProgress) -> bool:
        # Each row is diagonally dominant by PRIOR_GAMES, which bounds the error of every rating.
        return progress.largest_residual / PRIOR_GAMES <= RATING_TOLERANCE

    weight = F.col("games_played") + PRIOR_GAMES
    system = totals.withColumns(
        {"target": F.col("margin_sum"), "shift": weight, "diagonal": weight}
    )
    with pinned(matchups, team_key) as join_matchups:
        strengths = conjugate_gradient(system, team_key, matvec, has_converged)
    return totals.join(
        strengths.select(
            *team_key, (AVERAGE_RATING + F.col("solution")).alias("rating")
        ),
        team_key,
    )


def compute_impact_ratings(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Estimate each player's effect on the margin per 40 minutes, using ridge regression over all decided games."""
    margin = F.col("homescore").cast("double") - F.col("awayscore")
    game_margins = decided_games(games).select(
        "gameid", "hometeamid", "awayteamid", margin.alias("margin")
    )
    sign = F.when(F.col("teamid") == F.col("hometeamid"), 1).when(
        F.col("teamid") == F.col("awayteamid"), -1
    )
    stints = materialize(
        lookup_join(appearances(lines), game_margins, "gameid", "inner")
        .filter(sign.isNotNull())
        .select(
            "gameid",
            "personid",
            "margin",
            (sign * F.col("minutes") / GAME_MINUTES).alias("share"),
        )
    )
    share = F.col("share")
    system = stints.groupBy("personid").agg(
        F.count("*").alias("games_played"),
        F.sum(share * F.col("margin")).alias("target"),
        F.lit(IMPACT_PENALTY).alias("shift"),
        (F.sum(share * share) + IMPACT_PENALTY).alias("diagonal"),
    )
    baseline_loss = (
        stints.select("gameid", "margin")
        .distinct()
        .agg(total(F.col("margin") ** 2))
        .first()[0]
    )

    def matvec(coefs: DataFrame) -> DataFrame:
        fitted = (
            join_on_player(coefs)
            .groupBy("gameid")
            .agg(F.sum(share * F.col("value")).alias("fitted"))
        )
        return join_on_game(fitted).selectExpr("personid", "share * fitted AS product")

    def has_converged(progress: SolverProgress) -> bool:
        # Every eigenvalue is at least the ridge penalty, which bounds the optimality gap.
        gap_bound = progress.squared_residual / IMPACT_PENALTY
        return gap_bound <= LOSS_TOLERANCE * (baseline_loss - progress.gain - gap_bound)

    design_matrix = stints.drop("margin")
    with pinned(design_matrix, ["personid"]) as join_on_player, pinned(
        design_matrix, ["gameid"]
    ) as join_on_game:
        coefs = conjugate_gradient(
            system, ["personid"], matvec, has_converged
        ).withColumnRenamed("solution", "impact")
    return system.select("personid", "games_played").join(coefs, "personid")


def team_margin_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each team per season by its scoring margin, adjusted for its opponents; 100 is average.

    The difference between two teams' ratings is their expected margin on a neutral court.
    """
    return compute_margin_ratings(CurrentSnapshot(spark, data_dir).games)


def player_impact_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's effect on the final margin, adjusted for teammates and opponents.

    This captures what box scores miss, such as defence. Ratings of players with few minutes are shrunk toward zero.
    """
    snapshot = CurrentSnapshot(spark, data_dir)
    return compute_impact_ratings(snapshot.lines, snapshot.games)
