"""Tests for the warehouse tables that jobs write in addition to the DataFrames they return."""

from pyspark.sql import functions as F

from hooplake.plans.entities import GAME_STAT
from hooplake.plans.rebuild import prod_rollback_last_run, prod_upsert_players
from hooplake.plans.rekey import rekey_player_stats_64
from hooplake.plans.runs import daily_run, resume_stopped_run
from hooplake.sources.warehouse import Warehouse
from tests.support import assert_same_rows, collect_tables


def test_rekey_writes_stats_and_key_map_and_quarantines_null_keys(
    spark, folders, warehouse
):
    raw_df = GAME_STAT.history(spark, folders["awkward"])
    rekeyed_df = rekey_player_stats_64(spark, folders["awkward"], str(warehouse.root))
    assert set(warehouse.table("prod.game_stat_64").read().columns) > set(
        GAME_STAT.stage(raw_df).columns
    )
    assert_same_rows(
        warehouse.table("prod.game_stat_key_map").read(),
        rekeyed_df.select("old_id", "new_id", "was_shared"),
    )
    null_key_df = raw_df.filter(F.isnull("personid") | F.isnull("gameid"))
    assert_same_rows(
        warehouse.table("quarantine.prod_game_stat_64").read(), null_key_df
    )


def test_upsert_after_rollback_restores_table(spark, folders, warehouse, job_rows):
    prod_rollback_last_run(spark, folders["awkward"], str(warehouse.root))
    upserted_df = prod_upsert_players(spark, folders["awkward"], str(warehouse.root))
    assert_same_rows(upserted_df, job_rows("prod_upsert_players", "awkward"))


def test_resumed_run_writes_same_tables_as_uninterrupted_run(spark, folders):
    baseline_warehouse = Warehouse(spark)
    resumed_warehouse = Warehouse(spark)
    daily_run(spark, folders["small"], str(baseline_warehouse.root))
    resume_stopped_run(spark, folders["small"], str(resumed_warehouse.root))
    actual = collect_tables(resumed_warehouse)
    expected = collect_tables(baseline_warehouse)
    assert actual.keys() == expected.keys()
    for name in expected:
        assert_same_rows(actual[name], expected[name], tolerance=0)
    tables = [
        table
        for layer in ("raw", "staging", "prod")
        for table in resumed_warehouse.tables(layer)
    ]
    assert [table.require().partition_by for table in tables] == ["dwh_date"] * 13
