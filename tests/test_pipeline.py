"""Tests for daily runs and backfills from CSV files. All data is synthetic."""

import pytest

from hooplake.errors import (
    InvalidDefinitionError,
    InvalidRunDateError,
    MissingExportError,
    MissingTableError,
)
from hooplake.plans.entities import GAME, PLAYER
from hooplake.plans.pipeline import Pipeline
from hooplake.plans.production import AmbiguousMergeError
from hooplake.plans.templates import SqlEntity
from hooplake.sources.landing import Landing
from hooplake.sources.warehouse import Warehouse
from tests.awkward import COLLIDING_IDS
from tests.crashes import SimulatedCrash, stopping_at
from tests.support import collect_tables, day, write_landing_files

GAME_TYPE = SqlEntity(
    "game_type",
    "name",
    "SELECT DISTINCT gametype AS name, dwh_date FROM {schema}.games",
)
PIPELINE = Pipeline(("Games", "Players"), (GAME, PLAYER, GAME_TYPE))


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory) -> Landing:
    root = tmp_path_factory.mktemp("landing")
    first_id, second_id = COLLIDING_IDS
    write_landing_files(
        root,
        day(1),
        Games="gameId,gameType\n1,Cup\n2,Cup\n2,Cup",
        Players=f"personId,lastName\n{first_id},Ana",
    )
    write_landing_files(
        root,
        day(2),
        Games="GAMETYPE,GAMEID\nA,1\nB,1\nCup,3",
        Players=f"personId,lastName\n{second_id},Bo",
    )
    write_landing_files(root, day(3), Games="gameId,gameType\n9,Lost")
    write_landing_files(
        root, day(5), Games="gameId,gameType\n2,Playoffs", Players="personId\n"
    )
    return Landing(spark, str(root))


@pytest.fixture(scope="module")
def unbroken(spark, landing) -> dict[int, dict]:
    """Run each day that has all its exports, in order, and return a snapshot of all tables after each run."""
    warehouse, snapshots = Warehouse(spark), {}
    for day_number in (1, 2, 5):
        PIPELINE.run(day(day_number), landing, warehouse)
        snapshots[day_number] = collect_tables(warehouse)
    return snapshots


def test_raw_and_staging_hold_latest_run_while_production_accumulates(unbroken):
    tables = unbroken[5]
    assert tables["raw.Games"] == [("2", "Playoffs", day(5))]
    assert tables["staging.player"] == []
    game_types_and_days = sorted((row[4], row[-1].day) for row in tables["prod.game"])
    assert game_types_and_days == [
        ("Cup", 1),
        ("Cup", 2),
        ("Playoffs", 5),
        ("Playoffs", 5),
    ]
    assert [row[4] for row in tables["quarantine.prod_game"]] == ["A", "B"]
    assert tables["prod.game_type"] == [
        ("A", day(2)),
        ("B", day(2)),
        ("Cup", day(2)),
        ("Playoffs", day(5)),
    ]


@pytest.mark.parametrize(
    "run_date, refusal",
    [
        ("2025-3-1", InvalidRunDateError),
        (None, InvalidRunDateError),
        (day(3), MissingExportError),
    ],
)
def test_invalid_run_fails_before_any_write(landing, warehouse, run_date, refusal):
    with pytest.raises(refusal):
        PIPELINE.run(run_date, landing, warehouse)
    assert warehouse.namespaces() == []


def test_layer_rejects_run_date_missing_upstream(landing, warehouse, unbroken):
    PIPELINE.run(day(1), landing, warehouse)
    for run_layer in (PIPELINE.stage, PIPELINE.merge):
        with pytest.raises(MissingTableError, match="2025-03-02"):
            run_layer(day(2), warehouse)
    assert collect_tables(warehouse) == unbroken[1]


@pytest.mark.parametrize(
    "stop", ["raw.Players", "staging.game", "quarantine.prod_game", "prod.game"]
)
def test_resumed_run_matches_uninterrupted_run(landing, warehouse, unbroken, stop):
    PIPELINE.run(day(1), landing, warehouse)
    with stopping_at(warehouse.table(stop)), pytest.raises(SimulatedCrash):
        PIPELINE.run(day(2), landing, warehouse)
    assert all(
        rows in (unbroken[1].get(name), unbroken[2][name])
        for name, rows in collect_tables(warehouse).items()
    )

    PIPELINE.run(day(2), landing, warehouse, resume=True)
    assert collect_tables(warehouse) == unbroken[2]
    tables = [
        table
        for layer in ("raw", "staging", "prod")
        for table in warehouse.tables(layer)
    ]
    assert {table.require().number for table in tables} == {2}


def test_resume_detects_redelivered_file(spark, tmp_path, warehouse):
    for csv_text in ("gameId,gameType\n1,Cup", "gameId,gameType\n1,Playoffs"):
        write_landing_files(tmp_path, day(1), Games=csv_text)
        Pipeline.only(GAME).run(
            day(1), Landing(spark, str(tmp_path)), warehouse, resume=True
        )
    assert [row.game_type for row in warehouse.table("prod.game").read().collect()] == [
        "Playoffs"
    ]


def test_backfill_matches_daily_runs_and_reports_skipped_dates(
    landing, warehouse, unbroken
):
    report = PIPELINE.backfill(day(1), day(6), landing, warehouse)
    assert report.loaded == [day(1), day(2), day(5)]
    assert report.skipped == {
        day(3): "missing Players",
        day(4): "no files",
        day(6): "no files",
    }
    assert collect_tables(warehouse) == unbroken[5]


def test_backfill_can_be_split_into_date_ranges(landing, warehouse, unbroken):
    PIPELINE.backfill(day(1), day(1), landing, warehouse)
    PIPELINE.backfill(day(2), day(5), landing, warehouse)
    assert collect_tables(warehouse) == unbroken[5]


def test_strict_pipeline_fails_on_ambiguous_keys(landing, warehouse):
    strict_pipeline = Pipeline.from_settings(
        {"exports": ["Games"], "entities": ["game"], "strict": True}
    )
    with pytest.raises(AmbiguousMergeError):
        strict_pipeline.backfill(day(1), day(2), landing, warehouse)
    assert warehouse.table("prod.game").require().run_dates == [day(1)]


def test_strict_backfill_keeps_dates_loaded_before_failure(spark, tmp_path, warehouse):
    for day_number, ids in enumerate(["1", "2", "1\n1", "4"], 1):
        write_landing_files(tmp_path, day(day_number), Games=f"gameId\n{ids}")
    with pytest.raises(AmbiguousMergeError, match="2025-03-03"):
        Pipeline(GAME.sources, (GAME,), strict=True).backfill(
            day(1), day(4), Landing(spark, str(tmp_path)), warehouse
        )
    assert sorted(
        row.dwh_date for row in warehouse.table("prod.game").read().collect()
    ) == [day(1), day(2)]


def test_64_bit_keys_separate_players_whose_32_bit_keys_collide(
    landing, warehouse, unbroken
):
    pipeline_64_bit = Pipeline.from_settings(
        {"exports": ["Players"], "entities": ["player"], "key_bits": 64}
    )
    pipeline_64_bit.backfill(day(1), day(2), landing, warehouse)
    assert (
        len(unbroken[2]["prod.player"]),
        warehouse.table("prod.player").read().count(),
    ) == (1, 2)
    with pytest.raises(InvalidDefinitionError, match="player_id"):
        Pipeline.only(PLAYER).run(day(2), landing, warehouse, resume=True)


@pytest.mark.parametrize(
    "settings",
    [
        {"entities": ["arena"]},
        {"entities": ["game", "game"]},
        {"entities": [{"name": "arena"}]},
        {"exports": ["Games"]},
        {"key_bits": 48},
        {"lenient": True},
    ],
    ids=str,
)
def test_invalid_settings_are_rejected(settings):
    with pytest.raises(InvalidDefinitionError):
        Pipeline.from_settings(settings)
