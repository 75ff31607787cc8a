"""Compare ratings with single-machine reference implementations."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from hooplake.models.elo import compute_elo_ratings
from hooplake.plans.current import CurrentSnapshot
from tests.support import query_duckdb, assert_same_rows, expected_rows

DATASET_KINDS = ["small", "awkward"]
GAME_RESULTS_SQL = """
    SELECT season, hometeamid, awayteamid, homescore::BIGINT - awayscore FROM game_result ORDER BY game_date, gameid
"""


def reference_elo_ratings(data_dir: str) -> list[tuple]:
    histories = defaultdict(lambda: [1500.0])
    for _, home_team, away_team, margin in query_duckdb(data_dir, GAME_RESULTS_SQL):
        home = histories[home_team]
        away = histories[away_team]
        delta = 20 * (
            (margin > 0) - 1 / (1 + 10 ** ((away[-1] - home[-1] - 100) / 400))
        )
        home.append(home[-1] + delta)
        away.append(away[-1] - delta)
    return [
        (team, len(history) - 1, history[-1], max(history))
        for team, history in histories.items()
    ]


@pytest.mark.parametrize("kind", DATASET_KINDS)
def test_elo_ratings_match_reference(job_rows, folders, kind):
    assert_same_rows(
        job_rows("team_elo_ratings", kind),
        reference_elo_ratings(folders[kind]),
        tolerance=1e-12,
    )


def test_elo_ratings_are_independent_of_block_size(spark, folders):
    ratings_df = compute_elo_ratings(
        CurrentSnapshot(spark, folders["awkward"]).games, block_size=7
    )
    assert_same_rows(
        ratings_df, reference_elo_ratings(folders["awkward"]), tolerance=1e-12
    )


@pytest.mark.parametrize("kind", DATASET_KINDS)
def test_margin_ratings_match_linear_system_solution(job_rows, folders, kind):
    games = query_duckdb(folders[kind], GAME_RESULTS_SQL)
    teams = sorted(
        {(season, team) for season, home, away, _ in games for team in (home, away)}
    )
    matrix = 10 * np.eye(len(teams))
    margins = np.zeros(len(teams))
    for season, home, away, margin in games:
        team_indices = [teams.index((season, home)), teams.index((season, away))]
        matrix[np.ix_(team_indices, team_indices)] += [[1, -1], [-1, 1]]
        margins[team_indices] += [margin, -margin]
    ratings = 100 + np.linalg.solve(matrix, margins)
    expected = [
        (*team, int(matrix[n, n]) - 10, int(margins[n]), ratings[n])
        for n, team in enumerate(teams)
    ]
    assert_same_rows(job_rows("team_margin_rating", kind), expected, tolerance=1e-8)


@pytest.mark.parametrize("kind", DATASET_KINDS)
def test_impact_ratings_are_within_one_percent_of_optimal_ridge_loss(
    job_rows, folders, kind
):
    stints = query_duckdb(
        folders[kind],
        """
        SELECT gameid, personid, if(teamid = hometeamid, minutes, -minutes) / 40, homescore::DOUBLE - awayscore
        FROM appearance JOIN game_result USING (gameid) WHERE teamid IN (hometeamid, awayteamid)
        """,
    )
    ratings = job_rows("player_impact_rating", kind)
    assert_same_rows(
        [row[:2] for row in ratings], Counter(stint[1] for stint in stints).items()
    )

    games = list({stint[0] for stint in stints})
    players = [row.personid for row in ratings]
    shares = np.zeros((len(games), len(players)))
    margins = np.zeros(len(games))
    for game, player, share, margin in stints:
        shares[games.index(game), players.index(player)], margins[games.index(game)] = (
            share,
            margin,
        )

    def ridge_loss(impacts: np.ndarray) -> float:
        return np.sum((shares @ impacts - margins) ** 2) + 20 * np.sum(impacts**2)

    optimal_impacts = np.linalg.solve(
        shares.T @ shares + 20 * np.eye(len(players)), shares.T @ margins
    )
    assert ridge_loss(np.array([row.impact for row in ratings])) <= 1.01 * ridge_loss(
        optimal_impacts
    )


@pytest.mark.parametrize("kind", DATASET_KINDS)
def test_playoff_odds_match_simulation_with_more_trials(job_rows, folders, kind):
    standings = expected_rows(folders[kind], "team_standings")
    season = max(row[0] for row in standings)
    leagues = {team: league for year, team, league, *_ in standings if year == season}
    games = query_duckdb(
        folders[kind],
        f"""
        SELECT if(homescore > awayscore, [hometeamid, awayteamid], [awayteamid, hometeamid]), year(game_date) = season
        FROM game_result WHERE gametype = 'Regular Season' AND season = {season}
        """,
    )
    wins, losses = [
        Counter(teams[side] for teams, is_played in games if is_played)
        for side in (0, 1)
    ]
    expected_wins = Counter(wins)
    remaining = Counter()
    rng = np.random.default_rng(1)
    final_wins = {team: np.full(100_000, wins[team]) for team in leagues}
    for teams in (teams for teams, is_played in games if not is_played):
        strengths = np.array([(wins[team] + 1) / (losses[team] + 1) for team in teams])
        winners = rng.choice(2, 100_000, p=strengths / strengths.sum())
        for side, team in enumerate(teams):
            final_wins[team] += winners == side
            expected_wins[team] += strengths[side] / strengths.sum()
            remaining[team] += 1
    win_rates = {
        team: final_wins[team] / (wins[team] + losses[team] + remaining[team])
        for team in leagues
    }

    actual = job_rows("playoff_odds", kind)
    records = [
        (
            season,
            team,
            leagues[team],
            wins[team],
            losses[team],
            remaining[team],
            expected_wins[team],
        )
        for team in leagues
    ]
    assert_same_rows(
        [row[:7] for row in actual],
        [(*record[:6], float(record[6])) for record in records],
    )
    for row in actual:
        teams_ahead = sum(
            win_rates[team] > win_rates[row.teamid]
            for team in leagues
            if leagues[team] == row.league
        )
        assert row[7:] == pytest.approx(
            (np.mean(teams_ahead == 0), np.mean(teams_ahead < 4)), abs=0.02
        )
