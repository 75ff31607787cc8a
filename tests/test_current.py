"""Test current records, whether deduplicated from history tables or read from a snapshot."""

import shutil

from hooplake.marts.box_scores import box_score_wide
from hooplake.plans.current import CurrentSnapshot
from tests.support import assert_same_rows, day, get_physical_plan, write_table


def test_snapshot_avoids_shuffle_and_produces_same_report(
    spark, tmp_path, folders, job_rows
):
    data_dir = str(shutil.copytree(folders["awkward"], tmp_path / "data"))
    assert CurrentSnapshot(spark, data_dir).store() == [
        "player_statistics",
        "games",
        "players",
    ]
    assert CurrentSnapshot(spark, data_dir).store() == []
    assert "Exchange" not in get_physical_plan(CurrentSnapshot(spark, data_dir).lines)
    assert_same_rows(
        box_score_wide(spark, data_dir), job_rows("box_score_wide", "awkward")
    )


def test_stale_snapshot_is_ignored_after_history_append(spark, tmp_path):
    def get_game_types() -> list[str]:
        return [
            row.gametype
            for row in CurrentSnapshot(spark, str(tmp_path)).games.collect()
        ]

    for name in ("player_statistics", "games", "players"):
        write_table(
            tmp_path / f"{name}.parquet/1.parquet",
            name,
            [{"gameid": "1", "gametype": "Cup"}],
        )
    CurrentSnapshot(spark, str(tmp_path)).store()
    assert get_game_types() == ["Cup"]

    corrected_row = {"gameid": "1", "gametype": "Playoffs", "dwh_date": day(2)}
    write_table(tmp_path / "games.parquet/2.parquet", "games", [corrected_row])
    assert get_game_types() == ["Playoffs"]
    assert CurrentSnapshot(spark, str(tmp_path)).store() == ["games"]
