"""Tests for how many times jobs shuffle the box score history. All data is synthetic."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from hooplake.jobs import all_jobs
from hooplake.marts.box_scores import box_score_wide
from hooplake.operators.latest import COUNT_FIRST_SETTING
from hooplake.session import with_settings
from tests.support import (
    assert_same_rows,
    day,
    expected_rows,
    get_physical_plan,
    session_with,
    task_figures,
    write_table,
)


@pytest.mark.parametrize("name", ["rekey_player_stats_64", "box_score_wide"])
def test_deduplication_uses_one_shuffle_without_hot_keys(spark, tmp_path, name):
    rows = [
        {"personid": str(n), "gameid": str(n // 2), "dwh_date": day(day_number)}
        for day_number in (1, 2)
        for n in range(200)
    ]
    for table in ("player_statistics", "games", "players", "team_statistics"):
        write_table(tmp_path / f"{table}.parquet", table, rows)
    session = session_with(spark, {"spark.test.records": "true"})
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        if writer._df.sparkSession.conf.get("spark.test.records", None):
            plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        assert all_jobs()[name](session, str(tmp_path)).count() == 200
    dedup_plans = [
        subplan
        for plan in plans
        for subplan in re.findall(r"Window \[row_number.*?FileScan", plan, re.S)
    ]
    assert dedup_plans and all(
        subplan.count("Exchange") == 1 for subplan in dedup_plans
    ), dedup_plans
    assert not any(
        "Sort" in subplan.partition("Exchange")[2] for subplan in dedup_plans
    ), dedup_plans


def write_league(data_dir, stat_lines: list[dict]) -> str:
    """Write the stat lines for each of eight run dates, plus a few games, players and teams. Return the directory."""
    for day_number in range(1, 9):
        rows = [
            {**line, "points": str(day_number), "dwh_date": day(day_number)}
            for line in stat_lines
        ]
        write_table(
            data_dir / f"player_statistics.parquet/{day_number}.parquet",
            "player_statistics",
            rows,
        )
    ids = ["0", "0", "1", " 1", "", None]
    games = [
        {"gameid": key, "gamedate": "2025-01-01", "hometeamid": key, "awayteamid": "1"}
        for key in ids
    ]
    players = [
        {"personid": key, "firstname": f"a{key}", "lastname": "b"} for key in ids
    ]
    teams = [{"teamid": key, "gameid": key, "teamname": f"c{key}"} for key in ids]
    for table, rows in {
        "games": games,
        "players": players,
        "team_statistics": teams,
    }.items():
        write_table(data_dir / f"{table}.parquet", table, rows)
    return str(data_dir)


def test_current_stat_lines_are_shuffled_only_for_player_join(at_scale, tmp_path):
    edge_cases = [
        {"personid": person, "gameid": game}
        for person in (None, "", " 1")
        for game in (None, "", " 1")
    ]
    stat_lines = [
        {"personid": str(n % 10), "gameid": str(n // 10)} for n in range(3_000)
    ]
    data_dir = write_league(tmp_path, stat_lines + edge_cases * 2)
    with task_figures(at_scale) as metrics:
        wide_df = box_score_wide(at_scale, data_dir)
    assert_same_rows(wide_df, expected_rows(data_dir, "box_score_wide"))
    # Shuffle the eight loads and the current lines once; the counts and small tables add less than one more load.
    assert metrics["shuffled_rows"] < (8 + 1 + 1) * len(stat_lines)
    assert at_scale.conf.get(COUNT_FIRST_SETTING, None) is None


@pytest.mark.parametrize("hot", ["gameid", "personid"])
def test_box_score_wide_splits_hot_game_or_player_key(at_scale, tmp_path, hot):
    session = with_settings(at_scale, {"spark.sql.shuffle.partitions": "32"})
    stat_lines = [
        {"personid": str(n), "gameid": str(n), **({hot: "0"} if n % 2 else {})}
        for n in range(6_000)
    ]
    data_dir = write_league(tmp_path, stat_lines)
    with task_figures(session) as metrics:
        wide_df = box_score_wide(session, data_dir)
    assert_same_rows(wide_df, expected_rows(data_dir, "box_score_wide"))
    # Spread evenly, the eight loads give each task len(stat_lines) / 4 rows; the hot key has half of the stat lines.
    assert metrics["most_rows_fetched"] < len(stat_lines) / 3
