"""Test that models still score every row on synthetic datasets with little or no training signal."""

import math

import pytest

from hooplake.models.forecasts import (
    estimate_attendance,
    predict_home_win_probabilities,
    forecast_points,
)
from hooplake.models.positions import predict_positions
from hooplake.models.ratings import compute_impact_ratings
from hooplake.models.styles import (
    cluster_archetypes,
    find_most_similar,
    build_style_profiles,
)
from hooplake.plans.current import current_games, current_lines, current_players
from tests.support import make_history_df


def make_games_df(spark, num_games: int, **columns):
    """Build games in which each team plays once. Home and away wins alternate; the last game is in the next season."""
    rows = [
        {
            "gameid": str(i),
            "gamedate": "2024-01-01" if i < num_games - 1 else "2025-01-01",
            "hometeamid": f"home {i}",
            "awayteamid": f"away {i}",
            "homescore": str(i % 2 * 2),
            "awayscore": "1",
            **columns,
        }
        for i in range(num_games)
    ]
    return current_games(make_history_df(spark, "games", rows))


def make_lines_df(spark, num_games: int, points: list[int], first_minutes: str = "30"):
    """Build stat lines with one home player per entry in ``points``, who scores that many points in every game."""
    rows = [
        {
            "personid": str(person_id),
            "gameid": str(game_id),
            "teamid": f"home {game_id}",
            "points": str(player_points),
        }
        for person_id, player_points in enumerate(points)
        for game_id in range(num_games)
    ]
    rows = [
        {**row, "numminutes": "30" if i else first_minutes}
        for i, row in enumerate(rows)
    ]
    return current_lines(make_history_df(spark, "player_statistics", rows))


@pytest.mark.parametrize("points", [[5], [5, 5, 5], [5, 5, 9]], ids=str)
def test_handles_fewer_distinct_profiles_than_clusters(spark, points):
    profiles_df = build_style_profiles(make_lines_df(spark, 10, points))
    assignments = cluster_archetypes(profiles_df).collect()
    assert len({row.archetype for row in assignments}) == len(set(points))
    assert [row.distance for row in assignments] == [0] * len(points)
    assert find_most_similar(profiles_df).count() == len(points) * (len(points) - 1)


def test_uses_all_clusters_despite_extreme_outliers(spark):
    profiles_df = build_style_profiles(
        make_lines_df(spark, 10, [*range(20), 10**3, 10**5, 10**7, 10**9])
    )
    assert {row.archetype for row in cluster_archetypes(profiles_df).collect()} == set(
        range(6)
    )


@pytest.mark.parametrize(
    "count", [1, 41], ids=["no training season", "no informative input"]
)
def test_forecasts_fall_back_to_averages(spark, count):
    games_df = make_games_df(spark, count, attendance="700")
    (win_row,), (attendance_row,) = (
        predict_home_win_probabilities(games_df).collect(),
        estimate_attendance(games_df).collect(),
    )
    (points_row,) = forecast_points(
        make_lines_df(spark, count, [5]), games_df
    ).collect()
    assert win_row.home_win_probability == pytest.approx(0.5)
    assert (attendance_row.predicted, points_row.predicted) == pytest.approx(
        (700, 5) if count > 1 else (1, 0)
    )


@pytest.mark.parametrize("flags", [["center"], ["center", "center", "guard"]], ids=str)
def test_position_classifier_predicts_majority_class_without_features(spark, flags):
    rows = [{"personid": str(i), flags[i % len(flags)]: "True"} for i in range(60)]
    players_df = current_players(
        make_history_df(spark, "players", [*rows, {"personid": "unknown"}])
    )
    assert {
        row.predicted
        for row in predict_positions(players_df, make_lines_df(spark, 0, [])).collect()
    } == {"center"}


def test_impact_ratings_stay_finite_with_extreme_minutes(spark):
    impacts = compute_impact_ratings(
        make_lines_df(spark, 5, [5, 9], first_minutes="1e12"), make_games_df(spark, 5)
    ).collect()
    assert len(impacts) == 2 and all(math.isfinite(row.impact) for row in impacts)
