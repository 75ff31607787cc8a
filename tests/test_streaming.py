"""Tests for streaming jobs with out-of-order data, multiple micro-batches and mid-batch failures."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from hooplake.jobs import all_jobs
from hooplake.sources.warehouse import Warehouse
from hooplake.streaming.joined import stream_lines_with_games
from hooplake.streaming.runner import TriggerConfig
from hooplake.streaming.totals import stream_weekly_attendance
from tests.awkward import generate_edge_case_tables
from tests.crashes import stopping_at
from tests.support import (
    query_duckdb,
    assert_same_rows,
    day,
    expected_rows,
    write_table,
)

# For each stream, the table a micro-batch writes last or alongside others. A crash there leaves the batch partially applied.
CRASH_POINTS = {
    "stream_landing_to_raw": "live_raw.Games",
    "stream_distinct_teams": "live_staging.team",
    "stream_upsert_player_stats": "live.game_stat",
    "stream_player_totals": "live.player_total_rows",
    "stream_weekly_attendance": "live.weekly_attendance_rows",
    "stream_lines_with_games": "live.line_with_game_games",
}


def add_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    folder = data_dir / f"{table_name}.parquet"
    write_table(folder / f"{len(list(folder.glob('*')))}.parquet", table_name, rows)


@pytest.fixture(scope="module")
def interrupted(spark, tmp_path_factory):
    """Run each stream on a quarter of the edge-case rows, crash it on the next quarter, then resume with the rest."""
    data_dir = tmp_path_factory.mktemp("data")
    warehouse = Warehouse(spark)

    def ingest_quarters(*quarters: int) -> dict:
        for name, rows in generate_edge_case_tables().items():
            indexed_rows = [
                {**row, "row_id": row_id} for row_id, row in enumerate(rows)
            ]
            for quarter in quarters:
                add_file(data_dir, name, indexed_rows[quarter::4])
        with ThreadPoolExecutor() as pool:
            trigger = TriggerConfig(files_per_batch=1)
            return {
                name: pool.submit(
                    all_jobs()[name], spark, str(data_dir), str(warehouse.root), trigger
                )
                for name in CRASH_POINTS
            }

    ingest_quarters(2)
    with stopping_at(*map(warehouse.table, CRASH_POINTS.values())):
        failed_runs = ingest_quarters(0)
    return str(data_dir), warehouse, failed_runs, ingest_quarters(3, 1)


@pytest.mark.parametrize("name", CRASH_POINTS)
def test_stream_resumes_without_data_loss_or_duplicates(interrupted, name):
    data_dir, _, failed_runs, resumed_runs = interrupted
    with pytest.raises(
        StreamingQueryException, match=f"stopped at {CRASH_POINTS[name]}"
    ):
        failed_runs[name].result()
    assert_same_rows(resumed_runs[name].result(), expected_rows(data_dir, name))


def test_records_from_unrecognized_paths_are_quarantined_once(interrupted):
    data_dir, warehouse, *_ = interrupted
    unmatched_rows = query_duckdb(
        data_dir,
        "SELECT row_id FROM landing_records ANTI JOIN export_record USING (row_id)",
    )
    assert unmatched_rows
    assert_same_rows(
        warehouse.table("quarantine.stray_record").read().select("row_id"),
        unmatched_rows,
    )


@pytest.mark.parametrize(
    "name",
    ["stream_upsert_player_stats", "stream_player_totals", "stream_lines_with_games"],
)
def test_single_row_update_rewrites_small_fraction_of_each_table(
    spark, tmp_path, warehouse, name
):
    stat_lines = [
        {"personid": str(i), "gameid": str(i // 10), "points": "1"}
        for i in range(4_000)
    ]
    add_file(tmp_path, "games", [{"gameid": str(i)} for i in range(400)])
    for batch in (
        stat_lines,
        [{**stat_lines[7], "row_id": 4_000, "points": "9", "dwh_date": day(2)}],
    ):
        add_file(tmp_path, "player_statistics", batch)
        result_df = all_jobs()[name](spark, str(tmp_path), str(warehouse.root))
    assert Counter(row.points for row in result_df.collect()) == {1: 3_999, 9: 1}

    for table in warehouse.tables("live"):
        latest, previous = table.lineage()
        rows_written = table.read(
            replace(latest, folders=list({*latest.folders} - {*previous.folders}))
        ).count()
        assert rows_written <= (
            1 if table.name.endswith(("_rows", "_lines", "_games")) else 4_000 / 12
        )


def test_stream_join_handles_late_arriving_and_updated_game(at_scale, tmp_path):
    def run_and_collect_game_types() -> list[str]:
        joined_df = stream_lines_with_games(
            at_scale, str(tmp_path), str(tmp_path / "warehouse")
        )
        return [row.game_type for row in joined_df.collect()]

    add_file(tmp_path, "games", [])
    add_file(tmp_path, "player_statistics", [{"personid": "7", "gameid": "1"}])
    assert run_and_collect_game_types() == []
    for row_id, game_type in enumerate(["Cup", "Playoffs"], 1):
        add_file(
            tmp_path,
            "games",
            [{"row_id": row_id, "gameid": "1", "gametype": game_type}],
        )
        assert run_and_collect_game_types() == [game_type]


def test_week_is_deleted_when_its_only_game_is_rescheduled(spark, tmp_path):
    for row_id, game_date in enumerate(["2025-03-04", "2025-03-11"]):
        add_file(
            tmp_path,
            "games",
            [
                {
                    "row_id": row_id,
                    "gameid": "1",
                    "gamedate": game_date,
                    "attendance": "50",
                }
            ],
        )
        weekly_df = stream_weekly_attendance(
            spark, str(tmp_path), str(tmp_path / "warehouse")
        )
    assert_same_rows(weekly_df, [(day(10), None, 1, 50)])


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path, warehouse):
    session = spark.newSession()
    totals_table = warehouse.table("live.weekly_attendance")
    (tmp_path / "games.parquet").mkdir()

    def add_game_and_wait(game_number: int) -> None:
        write_table(
            temp_file := tmp_path / "draft",
            "games",
            [{"gameid": str(game_number), "gamedate": "2025-03-04"}],
        )
        temp_file.rename(tmp_path / f"games.parquet/{game_number}.parquet")
        while len(list(totals_table.lineage())) < game_number and not future.done():
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_weekly_attendance,
            session,
            str(tmp_path),
            str(warehouse.root),
            TriggerConfig("1 second"),
        )
        try:
            add_game_and_wait(1)
            add_game_and_wait(2)
        finally:
            for query in session.streams.active:
                query.processAllAvailable()
                query.stop()
    assert_same_rows(future.result(), [(day(3), None, 2, 0)])
