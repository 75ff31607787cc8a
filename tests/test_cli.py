"""Test the CLI end to end, from landing files to catalog tables, using synthetic data."""

import shlex

import pytest

from hooplake.cli.parser import main
from hooplake.jobs import all_jobs
from hooplake.operators.shapes import create_literal_df
from hooplake.plans.current import CurrentSnapshot
from tests.support import query_duckdb, assert_same_rows, day, write_landing_files


@pytest.fixture
def call(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command on the test warehouse, checks its exit code and returns its output."""
    write_landing_files(tmp_path, day(1), Games="gameId,gameType\n1,Cup\n2,Cup")
    write_landing_files(
        tmp_path, day(3), Games="gameId,gameType\n1,Playoffs\n2,Final\n2,Final\n3,Cup"
    )

    def run(command: str, status: int = 0) -> str:
        capsys.readouterr()
        args = shlex.split(command.replace("--landing", f"--landing {tmp_path}"))
        assert main([*args, "--warehouse", str(tmp_path / "warehouse")]) == status
        return "".join(capsys.readouterr())

    return run


def test_backfill_then_inspect_recover_and_undo(call, tmp_path):
    (config_path := tmp_path / "pipeline.toml").write_text(
        'exports = ["Games"]\nentities = ["game"]'
    )
    output = call(
        f"backfill --first 2025-03-01 --last 2025-03-03 --landing --pipeline {config_path}"
    )
    assert "2025-03-02 skipped: no files\n2025-03-03 loaded" in output
    assert (
        call(f"run --run-date 2025-03-03 --landing --pipeline {config_path} --resume")
        == ""
    )

    assert "prod.game@2 2025-03-03" in call("tables")
    assert call("versions --table prod.game") == "2 2025-03-03\n1 2025-03-01\n"
    assert "Playoffs" in call("show --table prod.game")
    assert "Playoffs" not in call("show --table prod.game --version 1")
    assert "|changed|game_type|1|" in call(
        "changes --table prod.game --key game_id"
    ).replace(" ", "")
    assert call("recover --table prod.game --key game_id") == "recovered 1 keys\n"
    assert call("undo --table prod.game") == "undid 2025-03-03\n"
    assert "Final" not in call("show --table prod.game")


def test_runs_each_layer_for_a_single_table(call, spark, warehouse):
    call("raw --run-date 2025-03-01 --export Games --landing")
    call("stage --run-date 2025-03-01 --entity game")
    assert "created" in call(
        "merge --run-date 2025-03-01 --source staging.game --target prod.game --key game_id"
    )
    call(
        "stage-sql --run-date 2025-03-01 --target staging.own --query 'SELECT * FROM {schema}.Games'"
    )
    assert_same_rows(
        warehouse.table("staging.own").read(), warehouse.table("raw.Games").read()
    )

    call(
        "merge-catalog --run-date 2025-03-01 --source staging.game --target league.game --key game_id"
    )
    assert_same_rows(spark.table("league.game"), warehouse.table("staging.game").read())
    for _ in range(2):
        call("publish --table prod.game --target league.game")
    assert_same_rows(spark.table("league.game"), warehouse.table("prod.game").read())
    assert spark.sql("SHOW PARTITIONS league.game").collect() == [
        ("dwh_date=2025-03-01",)
    ]


def test_tidy_compacts_without_data_loss(call, spark, warehouse):
    table = warehouse.table("live.thing")
    rows = [(1, day(1)), (2, day(1)), (3, day(2))]
    for row in rows:
        table.append(create_literal_df(spark, [row], "id int, dwh_date date"))
    assert len(call("tidy --table live.thing --keep 1").splitlines()) == 2
    assert len(table.require().folders) == 2
    assert_same_rows(table.read(), rows)
    assert_same_rows(table.read(table.version(3)), rows)


def test_builds_history_and_snapshot_from_landing_records(
    spark, tmp_path, folders, capsys
):
    landing_dir = str(tmp_path / "landing")
    history_dir = str(tmp_path / "history")
    assert main(["land", "--data", folders["small"], "--landing", landing_dir]) == 0
    for _ in range(2):
        assert main(["archive", "--landing", landing_dir, "--data", history_dir]) == 0
        assert main(["snapshot", "--data", history_dir]) == 0
    assert capsys.readouterr().out.endswith(
        "player_statistics is up to date\nstored nothing\n"
    )
    landed_games = query_duckdb(
        folders["small"],
        "SELECT DISTINCT gameid FROM landed_game WHERE gameid IS NOT NULL",
    )
    assert_same_rows(
        CurrentSnapshot(spark, history_dir).games.select("gameid"), landed_games
    )


def test_job_writes_result_to_target_table(call, warehouse, folders, job_rows):
    call(f"job stream_distinct_teams --data {folders['small']} --target mart.teams")
    assert_same_rows(
        warehouse.table("mart.teams").read(), job_rows("stream_distinct_teams", "small")
    )


@pytest.mark.parametrize(
    "line",
    [
        "run --run-date 03/01/2025 --landing",
        "run --run-date 2025-03-01 --landing",
        "run --run-date 2025-03-01 --landing --pipeline absent.toml",
        "show --table prod.game",
        "job team_standings --data anywhere --interval '1 minute'",
    ],
)
def test_rejected_command_prints_error_and_exits_nonzero(call, line):
    assert call(line, status=1).startswith("refused: ")


def test_all_jobs_are_listed(capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_jobs()
    )
