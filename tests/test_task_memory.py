"""Tests that per-task memory does not grow with table size. All test data is synthetic."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from hooplake.jobs import all_jobs
from tests.support import day, get_physical_plan, session_with, write_table

LINE_DEDUPLICATION_JOBS = [
    "player_master_table",
    "rekey_player_stats_64",
    "player_usage_rates",
    "stream_upsert_player_stats",
    "player_season_totals",
    "team_season_efficiency",
    "box_score_change_feed",
    "player_archetypes",
    "position_classifier",
]
LINE_AGGREGATION_JOBS = [
    "player_season_totals",
    "season_scoring_leaders",
    "team_season_efficiency",
    "player_archetypes",
    "position_classifier",
    "player_career_summary",
    "position_profile",
]


@pytest.fixture
def plans_of_job(spark, tmp_path):
    """Provide a function that runs a job on a few rows and returns the physical plans of its result and writes."""
    stat_line = {"personid": "1", "gameid": "1", "teamid": "a", "numminutes": "10"}
    game = {
        "gameid": "1",
        "gamedate": "2025-01-01",
        "hometeamid": "a",
        "awayteamid": "b",
    }
    write_table(
        tmp_path / "player_statistics.parquet",
        "player_statistics",
        [stat_line, {**stat_line, "dwh_date": day(2)}],
    )
    write_table(
        tmp_path / "games.parquet",
        "games",
        [{**game, "homescore": "2", "awayscore": "1"}],
    )
    write_table(tmp_path / "players.parquet", "players", [{"personid": "1"}])
    session = session_with(spark, {"spark.test.records": "true"})
    original_write = DataFrameWriter.parquet
    plans = []

    def record_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        if writer._df.sparkSession.conf.get("spark.test.records", None):
            plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def collect_plans(name: str) -> list[str]:
        with patch.object(DataFrameWriter, "parquet", record_plan_and_write):
            return [get_physical_plan(all_jobs()[name](session, str(tmp_path))), *plans]

    return collect_plans


@pytest.mark.parametrize("name", LINE_DEDUPLICATION_JOBS)
def test_deduplication_rebalances_to_avoid_sorting_whole_input_split(
    plans_of_job, name
):
    source_pattern = (
        r"WindowGroupLimit [^\n]*Partial.*?- ((?:Exchange|FileScan|Scan) [^\n]*)"
    )
    sources = [
        source
        for plan in plans_of_job(name)
        for source in re.findall(source_pattern, plan, re.S)
    ]
    assert sources and all("REBALANCE" in source for source in sources), sources


@pytest.mark.parametrize("name", LINE_AGGREGATION_JOBS)
def test_stat_lines_are_rebalanced_before_partial_aggregation(plans_of_job, name):
    source_pattern = r"(?=HashAggregate[^\n]*partial_.*?- ((?:Exchange|FileScan|Scan|Window) [^\n]*))"
    sources = [
        source
        for plan in plans_of_job(name)
        for source in re.findall(source_pattern, plan, re.S)
    ]
    assert any("REBALANCE" in source for source in sources), sources
    assert not any("row_number" in source for source in sources), sources


def test_game_calendar_is_not_broadcast(plans_of_job):
    (plan,) = plans_of_job("player_season_totals")
    assert "Join" in plan and "BroadcastExchange" not in plan


def test_daily_team_form_is_not_broadcast(plans_of_job):
    join_plans = [plan for plan in plans_of_job("home_win_model") if "Join" in plan]
    assert join_plans and not any("BroadcastExchange" in plan for plan in join_plans)
