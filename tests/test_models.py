"""Test model performance on holdout data and check for data leakage."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from hooplake.models.forecasts import (
    estimate_attendance,
    predict_home_win_probabilities,
    forecast_points,
)
from hooplake.models.positions import predict_positions
from hooplake.plans.current import CurrentSnapshot
from hooplake.sources.exports import POSITIONS
from tests.support import query_duckdb, assert_same_rows, day

DATASET_KINDS = ["small", "awkward"]
SCORED_APPEARANCES_SQL = "(SELECT * FROM dated_appearance WHERE points IS NOT NULL)"
ATTENDANCE_SQL = "(SELECT gameid, season, if(attendance > 0, attendance, NULL) AS crowd FROM current_game WHERE season NOTNULL)"
LATEST_SEASON_PREDICATE = "season = max(season) OVER ()"
POSITION_LABELS_SQL = """(
    SELECT personid, player_id % 5 = 0 AS held_out,
        [if(is_guard, 'guard', NULL), if(is_forward, 'forward', NULL), if(is_center, 'center', NULL)]
            .filter(lambda name: name NOTNULL) AS labels
    FROM current_player
)"""

# Job name -> (SQL for the rows it must score, upper bound on the prediction in its last column).
FORECASTS = {
    "home_win_model": (
        f"SELECT gameid, game_date, homescore > awayscore FROM game_result QUALIFY {LATEST_SEASON_PREDICATE}",
        1,
    ),
    "attendance_model": (
        f"SELECT * FROM {ATTENDANCE_SQL} QUALIFY {LATEST_SEASON_PREDICATE} OR crowd IS NULL",
        2**40,
    ),
    "points_forecast": (
        f"SELECT personid, gameid, game_date, points FROM {SCORED_APPEARANCES_SQL} QUALIFY {LATEST_SEASON_PREDICATE}",
        100,
    ),
}


def training_mean(data_dir: str, target_expr: str, relation: str) -> float:
    ((mean,),) = query_duckdb(
        data_dir,
        f"SELECT avg({target_expr}) FROM (SELECT * FROM {relation} QUALIFY NOT {LATEST_SEASON_PREDICATE})",
    )
    return mean


def actual_and_predicted(rows: list) -> np.ndarray:
    return np.array([row[-2:] for row in rows if row[-2] is not None], dtype=float).T


@pytest.mark.parametrize("kind", DATASET_KINDS)
@pytest.mark.parametrize("name", FORECASTS)
def test_forecast_scores_expected_rows_within_bounds(job_rows, folders, name, kind):
    expected_sql, upper_bound = FORECASTS[name]
    assert_same_rows(
        [row[:-1] for row in job_rows(name, kind)],
        query_duckdb(folders[kind], expected_sql),
    )
    assert all(0 <= row[-1] <= upper_bound for row in job_rows(name, kind))


def test_home_win_model_beats_base_rate(job_rows, folders):
    actual, predicted = actual_and_predicted(job_rows("home_win_model", "medium"))
    base_rate = training_mean(
        folders["medium"], "(homescore > awayscore)::INTEGER", "game_result"
    )
    assert np.mean((predicted - actual) ** 2) < np.mean((base_rate - actual) ** 2)


@pytest.mark.parametrize("count", [2, 29])
def test_home_win_model_beats_base_rate_with_small_training_set(spark, folders, count):
    training_sql = f"SELECT gameid, homescore > awayscore FROM game_result QUALIFY NOT {LATEST_SEASON_PREDICATE} ORDER BY game_date, gameid"
    outcomes = query_duckdb(folders["medium"], training_sql)
    games_df = CurrentSnapshot(spark, folders["medium"]).games.filter(
        ~F.col("gameid").isin(*dict(outcomes[count:]))
    )
    actual, predicted = actual_and_predicted(
        predict_home_win_probabilities(games_df).collect()
    )
    base_rate = np.mean([home_won for _, home_won in outcomes[:count]])
    assert len(actual) >= 200 and np.mean((predicted - actual) ** 2) < np.mean(
        (base_rate - actual) ** 2
    )


def test_attendance_model_beats_mean_baseline(job_rows, folders):
    actual, predicted = actual_and_predicted(job_rows("attendance_model", "medium"))
    mean = training_mean(folders["medium"], "crowd", ATTENDANCE_SQL)
    assert np.abs(predicted - actual).mean() <= 0.7 * np.abs(mean - actual).mean()


def test_points_forecast_beats_mean_baseline(job_rows, folders):
    actual, predicted = actual_and_predicted(job_rows("points_forecast", "medium"))
    mean = training_mean(folders["medium"], "points", SCORED_APPEARANCES_SQL)
    assert np.abs(predicted - actual).mean() <= 0.9 * np.abs(mean - actual).mean()


def test_home_win_model_does_not_leak_same_day_or_future_scores(
    spark, job_rows, folders
):
    original = job_rows("home_win_model", "small")
    cutoff = sorted(row.game_date for row in original)[len(original) // 2]
    on_or_after_cutoff = F.col("game_date") >= cutoff
    swaps = {"homescore": "awayscore", "awayscore": "homescore"}
    games_df = CurrentSnapshot(spark, folders["small"]).games.withColumns(
        {
            column: F.when(on_or_after_cutoff, F.col(other)).otherwise(F.col(column))
            for column, other in swaps.items()
        }
    )
    perturbed = predict_home_win_probabilities(games_df).collect()
    assert_same_rows(
        *[
            [(row.gameid, row[-1]) for row in rows if row.game_date <= cutoff]
            for rows in (perturbed, original)
        ]
    )


def test_points_forecast_does_not_leak_same_day_or_future_points(
    spark, job_rows, folders
):
    original = job_rows("points_forecast", "small")
    cutoff = sorted(row.game_date for row in original)[len(original) // 2]
    on_or_after_cutoff = F.col("gameid").isin(
        [row.gameid for row in original if row.game_date >= cutoff]
    )
    snapshot = CurrentSnapshot(spark, folders["small"])
    lines_df = snapshot.lines.withColumn(
        "points", F.col("points") + 9 * on_or_after_cutoff.cast("int")
    )
    perturbed = forecast_points(lines_df, snapshot.games).collect()
    assert_same_rows(
        *[
            [(*row[:2], row[-1]) for row in rows if row.game_date <= cutoff]
            for rows in (perturbed, original)
        ]
    )


def test_attendance_model_does_not_leak_latest_season(spark, job_rows, folders):
    original = job_rows("attendance_model", "small")
    is_latest = F.col("season") == max(row.season for row in original)
    games_df = CurrentSnapshot(spark, folders["small"]).games
    perturbed_df = estimate_attendance(
        games_df.withColumn(
            "attendance", F.when(is_latest, 5).otherwise(games_df.attendance)
        )
    )
    assert_same_rows(
        perturbed_df.select("gameid", "predicted"),
        [(row.gameid, row.predicted) for row in original],
    )


@pytest.mark.parametrize("kind", DATASET_KINDS)
def test_position_classifier_scores_unlabelled_and_holdout_players(
    job_rows, folders, kind
):
    expected_sql = f"SELECT personid, labels[1] FROM {POSITION_LABELS_SQL} WHERE len(labels) = 0 OR len(labels) = 1 AND held_out"
    predictions = job_rows("position_classifier", kind)
    assert_same_rows(
        [row[:2] for row in predictions], query_duckdb(folders[kind], expected_sql)
    )
    assert {row.predicted for row in predictions} <= set(POSITIONS)


def test_position_classifier_beats_majority_class_baseline(job_rows, folders):
    training_sql = f"{POSITION_LABELS_SQL} WHERE len(labels) = 1 AND NOT held_out"
    ((majority_class,),) = query_duckdb(
        folders["medium"], f"SELECT mode(labels[1]) FROM {training_sql}"
    )
    holdout_rows = [
        row for row in job_rows("position_classifier", "medium") if row.label
    ]
    accuracy_gain = np.mean(
        [
            (row.label == row.predicted) - (row.label == majority_class)
            for row in holdout_rows
        ]
    )
    assert len(holdout_rows) >= 100 and accuracy_gain >= 0.2


def test_position_classifier_does_not_leak_holdout_labels(spark, job_rows, folders):
    snapshot = CurrentSnapshot(spark, folders["small"])
    is_holdout = F.hash("personid") % 5 == 0
    swaps = {"is_guard": "is_center", "is_center": "is_guard"}
    swapped = {
        column: F.when(is_holdout, F.col(other)).otherwise(F.col(column))
        for column, other in swaps.items()
    }
    perturbed_df = predict_positions(
        snapshot.players.withColumns(swapped), snapshot.lines
    ).drop("label")
    assert_same_rows(
        perturbed_df,
        [
            (row.personid, row.predicted)
            for row in job_rows("position_classifier", "small")
        ],
    )


def load_standardized_profiles(data_dir: str) -> dict[str, np.ndarray]:
    stat_columns = (
        "points",
        "assists",
        "blocks",
        "steals",
        "threes",
        "defensive",
        "offensive",
    )
    rates_sql = ", ".join(
        f"36 * sum(coalesce({name}, 0)) / sum(minutes)" for name in stat_columns
    )
    rows = query_duckdb(
        data_dir,
        f"SELECT personid, {rates_sql} FROM appearance GROUP BY personid HAVING count(*) >= 10",
    )
    vectors = np.array([row[1:] for row in rows])
    return dict(
        zip(
            [row[0] for row in rows],
            (vectors - vectors.mean(axis=0)) / vectors.std(axis=0),
        )
    )


@pytest.mark.parametrize("kind", DATASET_KINDS)
def test_similar_players_match_exact_nearest_neighbors(job_rows, folders, kind):
    profiles = load_standardized_profiles(folders[kind])
    expected = []
    for person_id, query_vector in profiles.items():
        neighbors = sorted(
            (np.linalg.norm(query_vector - vector), other_id)
            for other_id, vector in profiles.items()
            if other_id != person_id
        )
        expected += [
            (person_id, rank, other_id, distance)
            for rank, (distance, other_id) in enumerate(neighbors[:5], 1)
        ]
    assert_same_rows(job_rows("similar_players", kind), expected)


@pytest.mark.parametrize("kind", [*DATASET_KINDS, "medium"])
def test_archetypes_explain_at_least_half_the_variance(job_rows, folders, kind):
    profiles = load_standardized_profiles(folders[kind])
    rows = job_rows("player_archetypes", kind)
    assert sorted(row.personid for row in rows) == sorted(profiles)
    vectors = np.array([profiles[row.personid] for row in rows])
    labels = np.array([row.archetype for row in rows])
    distances = [
        np.linalg.norm(vector - vectors[labels == label].mean(axis=0))
        for vector, label in zip(vectors, labels)
    ]
    assert [row.distance for row in rows] == pytest.approx(distances, abs=1e-9)
    if len(rows) >= 50:
        assert set(labels) == set(range(6))
        assert np.sum(np.square(distances)) <= np.sum(vectors**2) / 2
