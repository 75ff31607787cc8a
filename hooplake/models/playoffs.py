"""Monte Carlo simulation of the remaining games, estimating each team's odds in its league as of New Year."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from hooplake.functions.draws import generate_uniform_draws
from hooplake.functions.nulls import total
from hooplake.marts.teams import get_latest_leagues
from hooplake.models.features import hold_out_latest_season
from hooplake.operators.joins import lookup_join
from hooplake.plans.current import (
    REGULAR_SEASON,
    CurrentSnapshot,
    explode_home_away,
    decided_games,
)
from hooplake.sources.history import read_table
from hooplake.sources.scratch import materialize

PLAYOFF_PLACES = 4
# This many trials keeps the standard error of each probability at or below 0.0036.
TRIALS = 20_000
# Each task holds a teams-by-trials matrix for one band (a hash bucket of teams). Larger leagues span several bands.
TEAMS_PER_BAND = 200


def simulate_season_odds(
    games: DataFrame,
    team_histories: DataFrame,
    trials: int = TRIALS,
    teams_per_band: int = TEAMS_PER_BAND,
) -> DataFrame:
    """Per team of the latest regular season: its record at New Year, expected wins and chances of a top place.

    A remaining game goes to either team in proportion to its strength, ``(wins + 1) / (losses + 1)``.
    Its draw in a trial is a hash of both, so the two teams agree on the winner without meeting in a task.
    """
    regular_season = explode_home_away(
        decided_games(games).filter(F.col("gametype") == REGULAR_SEASON)
    )
    sides = hold_out_latest_season(regular_season).filter("held_out")
    is_played = F.year("game_date") == F.col("season")
    teams = materialize(
        sides.groupBy("season", "teamid")
        .agg(
            F.count_if(is_played & (F.col("margin") > 0)).alias("wins"),
            F.count_if(is_played & (F.col("margin") < 0)).alias("losses"),
            F.count_if(~is_played).alias("games_left"),
        )
        .join(get_latest_leagues(team_histories), "teamid", "left")
        .withColumn("strength", (F.col("wins") + 1) / (F.col("losses") + 1))
    )
    opponents = teams.selectExpr("teamid AS opponent", "strength AS opposing")
    remaining = lookup_join(
        lookup_join(sides.filter(~is_played), opponents, "opponent"),
        teams.drop("season"),
        "teamid",
    )
    win_prob = F.col("strength") / (F.col("strength") + F.col("opposing"))
    win_probs = materialize(
        remaining.select("teamid", "gameid", "side", win_prob.alias("chance"))
    )

    finish_counts = _count_top_finishes(teams, win_probs, trials, teams_per_band)
    expected_remaining_wins = win_probs.groupBy("teamid").agg(
        total("chance").alias("to_come")
    )
    return (
        teams.join(expected_remaining_wins, "teamid", "left")
        .join(finish_counts, "teamid", "left")
        .select(
            *["season", "teamid", "league", "wins", "losses", "games_left"],
            (F.col("wins") + F.zeroifnull("to_come")).alias("expected_wins"),
            (F.zeroifnull("firsts") / trials).alias("first_chance"),
            (F.zeroifnull("playoffs") / trials).alias("playoff_chance"),
        )
    )


def _count_top_finishes(
    teams: DataFrame, win_probs: DataFrame, trials: int, teams_per_band: int
) -> DataFrame:
    """Count the trials in which each team finishes first and those in which it makes the playoffs.

    A single-band league is ranked inside the task that simulates it, avoiding a row per trial. In a larger
    league, each band emits its top finishers per trial, which together include the league's top finishers.
    """
    band_counts = teams.groupBy("league").agg(
        F.ceil(F.count("*") / teams_per_band).alias("bands")
    )
    banded = lookup_join(teams, band_counts, "league", match_nulls=True).select(
        *["league", "teamid", "wins", "bands"],
        F.pmod(F.xxhash64("teamid"), F.col("bands")).alias("band"),
        (F.col("wins") + F.col("losses") + F.col("games_left")).alias("games"),
    )
    remaining = win_probs.select(
        "teamid", F.xxhash64("gameid").alias("seed"), "side", "chance"
    )
    schedule = materialize(
        banded.unionByName(
            lookup_join(remaining, banded, "teamid"), allowMissingColumns=True
        )
    )
    # The rows are few but expensive to process, so AQE must not coalesce their partitions.
    num_partitions = int(teams.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def group_by_band(condition: str) -> GroupedData:
        return (
            schedule.filter(condition)
            .repartition(num_partitions, "league", "band")
            .groupBy("league", "band")
        )

    def count_finishes(band: pa.Table) -> pa.Table:
        band_teams, win_rates = _simulate_band(band, trials)
        firsts, playoffs = [
            _is_in_top_places(win_rates, top_n).sum(axis=1)
            for top_n in (1, PLAYOFF_PLACES)
        ]
        return pa.table(
            {"teamid": band_teams["teamid"], "firsts": firsts, "playoffs": playoffs}
        )

    def list_contenders(band: pa.Table) -> pa.Table:
        band_teams, win_rates = _simulate_band(band, trials)
        team_idx, trial_idx = np.nonzero(_is_in_top_places(win_rates, PLAYOFF_PLACES))
        key_columns = {
            name: band_teams[name].take(team_idx) for name in ("league", "teamid")
        }
        return pa.table(
            {**key_columns, "trial": trial_idx, "share": win_rates[team_idx, trial_idx]}
        )

    single_band = group_by_band("bands = 1").applyInArrow(
        count_finishes, "teamid string, firsts long, playoffs long"
    )
    return single_band.unionByName(
        group_by_band("bands > 1")
        .applyInArrow(
            list_contenders, "league string, teamid string, trial long, share double"
        )
        .withColumn(
            "place",
            F.rank().over(
                Window.partitionBy("league", "trial").orderBy(F.desc("share"))
            ),
        )
        .filter(F.col("place") <= PLAYOFF_PLACES)
        .groupBy("teamid")
        .agg(
            F.count_if(F.col("place") == 1).alias("firsts"),
            F.count("*").alias("playoffs"),
        )
    )


def _simulate_band(band: pa.Table, trials: int) -> tuple[pa.Table, np.ndarray]:
    """Simulate one band and return its teams with a teams-by-trials matrix of final win rates.

    The input has one row per team with a null ``seed``, plus one seeded row for each of that team's remaining games.
    """
    teams = band.filter(band["seed"].is_null())
    games = band.filter(band["seed"].is_valid())
    simulated_wins = np.zeros((len(teams), trials), np.int32)
    wins_by_team = dict(zip(teams["teamid"].to_pylist(), simulated_wins))
    sides = zip(*[games[name].to_pylist() for name in ("teamid", "side", "chance")])
    for (team_id, side, win_prob), draws in zip(
        sides, generate_uniform_draws(games["seed"].to_numpy(), trials)
    ):
        wins_by_team[team_id] += (draws if side == "home" else 1 - draws) < win_prob
    return (
        teams,
        (teams["wins"].to_numpy()[:, None] + simulated_wins)
        / teams["games"].to_numpy()[:, None],
    )


def _is_in_top_places(win_rates: np.ndarray, top_n: int) -> np.ndarray:
    """Return a teams-by-trials mask that is true where fewer than ``top_n`` teams have a higher win rate."""
    return win_rates >= np.sort(win_rates, axis=0)[-min(top_n, len(win_rates))]


def playoff_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play out the latest regular season from New Year, for each team's chances of first place and of the top four.

    Teams with the same share of wins share a place, and the same input always gives the same chances.
    """
    return simulate_season_odds(
        CurrentSnapshot(spark, data_dir).games,
        read_table(spark, data_dir, "team_histories"),
    )
