"""Tests for the season simulation: random draws, rankings and shuffle volume. All data is synthetic."""

from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hooplake.models.playoffs import simulate_season_odds
from hooplake.plans.current import current_games
from tests.support import assert_same_rows, make_history_df, task_figures

LEAGUES = {
    str(team): "North" if team < 8 else "South" if team < 10 else None
    for team in range(16)
}
# Team 15 has no remaining games.
PLAYED = [("15", "0"), ("1", "2"), ("1", "9")]
REMAINING = list(permutations(list(LEAGUES)[:-1], 2))[::4]


def compute_season_odds(spark, **options):
    schedule = [
        *[(teams, "2024-11-01") for teams in PLAYED],
        *[(teams, "2025-02-01") for teams in REMAINING],
    ]
    result = {"gametype": "Regular Season", "homescore": "2", "awayscore": "1"}
    games = [
        {
            "gameid": f"{home}-{away}-{day}",
            "hometeamid": home,
            "awayteamid": away,
            "gamedate": day,
            **result,
        }
        for (home, away), day in schedule
    ]
    teams = [{"teamid": team, "league": league} for team, league in LEAGUES.items()]
    return simulate_season_odds(
        current_games(make_history_df(spark, "games", games)),
        make_history_df(spark, "team_histories", teams),
        **options,
    )


@pytest.mark.parametrize("teams_per_band", [5, 200])
def test_odds_match_reference_simulation_regardless_of_band_size(spark, teams_per_band):
    trials = 300
    hashes = [
        F.xxhash64(F.lit(f"{home}-{away}-2025-02-01"), F.col("id").cast("int"))
        for home, away in REMAINING
    ]
    draws_df = spark.range(1, trials + 1).select(
        *[F.shiftrightunsigned(value, 11) / 2**53 for value in hashes]
    )
    wins, losses = [
        {team: sum(game[side] == team for game in PLAYED) for team in LEAGUES}
        for side in (0, 1)
    ]
    strength = {team: (wins[team] + 1) / (losses[team] + 1) for team in LEAGUES}
    final_wins = {team: np.full(trials, wins[team]) for team in LEAGUES}
    for (home, away), draws in zip(REMAINING, np.array(draws_df.collect()).T):
        home_wins = draws < strength[home] / (strength[home] + strength[away])
        final_wins[home] += home_wins
        final_wins[away] += ~home_wins
    win_rates = {
        team: final_wins[team] / sum(team in game for game in PLAYED + REMAINING)
        for team in LEAGUES
    }
    expected = []
    for team, league in LEAGUES.items():
        teams_ahead = sum(
            win_rates[rival] > win_rates[team]
            for rival in LEAGUES
            if LEAGUES[rival] == league
        )
        expected.append(
            (team, float(np.mean(teams_ahead == 0)), float(np.mean(teams_ahead < 4)))
        )
    odds_df = compute_season_odds(spark, trials=trials, teams_per_band=teams_per_band)
    assert_same_rows(
        odds_df.select("teamid", "first_chance", "playoff_chance"), expected
    )


def test_trials_are_not_shuffled_as_rows(spark):
    with task_figures(spark) as metrics:
        compute_season_odds(spark).collect()
    assert metrics["shuffled_rows"] < 2_000
