"""Tests for warehouse tables and scratch folders."""

import dataclasses
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from hooplake.errors import (
    InvalidDefinitionError,
    ConcurrentWriteError,
    MissingTableError,
    Refusal,
)
from hooplake.operators.shapes import create_literal_df
from hooplake.plans.maintenance import find_unreferenced_folders
from hooplake.sources.files import Location
from hooplake.sources.scratch import (
    SHARED_FOLDER_SETTING,
    IterationStateStore,
    create_work_folder,
)
from tests.support import assert_same_rows, day, get_physical_plan

SCHEMA = "id int, dwh_date date"


def make_dated_df(spark, *day_numbers: int):
    return create_literal_df(
        spark, [(day_number, day(day_number)) for day_number in day_numbers], SCHEMA
    )


def test_replace_drops_existing_partitions_and_columns(spark, warehouse):
    table = warehouse.table("raw.Games")
    table.replace(make_dated_df(spark, 1, 2))
    table.replace(make_dated_df(spark, 3).withColumnRenamed("id", "other"))
    assert table.read().columns == ["other", "dwh_date"]
    assert_same_rows(table.read(), [(3, day(3))])


def test_reads_have_snapshot_isolation(spark, warehouse):
    table = warehouse.table("prod.game")
    table.replace(make_dated_df(spark, 1))
    snapshot_df = table.read()
    table.replace(make_dated_df(spark, 2))
    assert_same_rows(snapshot_df, [(1, day(1))])
    assert_same_rows(table.read(table.version(1)), [(1, day(1))])


def test_empty_table_preserves_schema(spark, warehouse):
    table = warehouse.table("prod.game")
    table.replace(make_dated_df(spark))
    assert table.read().dtypes == [("id", "int"), ("dwh_date", "date")]
    assert table.read().isEmpty()


def test_uncommitted_write_is_invisible_and_listed_as_unreferenced(spark, warehouse):
    table = warehouse.table("prod.game")
    table.replace(make_dated_df(spark, 1))
    uncommitted_version = table.prepare(table.current(), add=make_dated_df(spark, 2))
    table.append(make_dated_df(spark, 3))
    assert_same_rows(table.read(), make_dated_df(spark, 1, 3))
    (unreferenced_folder,) = find_unreferenced_folders(table, keep_versions=5)
    assert unreferenced_folder.endswith(uncommitted_version.folders[-1])


def test_second_commit_from_same_base_version_is_rejected(spark, warehouse):
    table = warehouse.table("prod.game")
    first, second = [
        table.prepare(None, add=make_dated_df(spark, day_number))
        for day_number in (1, 2)
    ]
    table.publish(first)
    with pytest.raises(ConcurrentWriteError):
        table.publish(second)
    assert_same_rows(table.read(), [(1, day(1))])


def test_restore_rejects_version_with_missing_files(spark, warehouse):
    table = warehouse.table("prod.game")
    table.replace(make_dated_df(spark, 1))
    expired_version = dataclasses.replace(
        table.require(), folders=["_write=gone/dwh_date=2025-03-01"]
    )
    with pytest.raises(MissingTableError, match="expired"):
        table.prepare_restore(table.require(), expired_version)
    assert_same_rows(table.read(), [(1, day(1))])


def test_current_returns_latest_of_many_versions(spark, warehouse):
    table = warehouse.table("prod.game")
    table.replace(make_dated_df(spark, 1))
    for version_number in range(2, 20):
        table.publish(table.prepare(table.current()))
        assert table.current().number == version_number


def test_append_with_new_column_evolves_schema(spark, warehouse):
    table = warehouse.table("raw.Games")
    table.append(make_dated_df(spark, 1))
    table.append(make_dated_df(spark, 2).withColumn("arena code", F.lit("x")))
    assert_same_rows(table.read(), [(1, day(1), None), (2, day(2), "x")])


def test_run_date_filter_prunes_partitions(spark, warehouse):
    table = warehouse.table("prod.game")
    table.replace(make_dated_df(spark, 1, 2))
    assert "PartitionFilters: [isnotnull(dwh_date" in get_physical_plan(
        table.read().filter(F.col("dwh_date") == day(2))
    )


def test_multi_date_write_produces_one_file_per_partition(spark, warehouse):
    table = warehouse.table("prod.game")
    days = range(1, 11)
    df = make_dated_df(spark, *days, *days, *days, *days).repartition(4)
    table.replace(df, run_dates=list(map(day, days)))
    assert len(table.read().inputFiles()) == len(days)


def test_child_of_root_path_preserves_uri_scheme(spark):
    assert str(Location.of(spark, "file:///") / "landing") == "file:/landing"


def test_table_lookup_requires_exact_name(spark, warehouse):
    assert warehouse.namespaces() == []
    warehouse.table("raw.Games").replace(make_dated_df(spark, 1))
    assert warehouse.namespaces() == ["raw"]
    assert [table.name for table in warehouse.tables("raw")] == ["Games"]
    with pytest.raises(MissingTableError):
        warehouse.table("raw.Game").read()


@pytest.mark.parametrize("name", ["games", "a.b.c", "../raw.games", "raw.*", ""])
def test_rejects_malformed_table_names_and_path_traversal(warehouse, name):
    with pytest.raises(InvalidDefinitionError):
        warehouse.table(name)


def test_work_folder_is_created_in_shared_folder_and_deleted_on_exit(spark):
    with create_work_folder(spark) as folder:
        assert spark.conf.get(SHARED_FOLDER_SETTING) in str(folder) and folder.exists()
    assert not folder.exists() and Path(spark.conf.get(SHARED_FOLDER_SETTING)).exists()


def test_work_folder_requires_shared_folder_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(Refusal, match=SHARED_FOLDER_SETTING):
        create_work_folder(mock_spark)


def test_iteration_store_retains_only_latest_state(spark):
    store = IterationStateStore()
    first_df, _ = store.advance(spark.range(3, numPartitions=1), total=F.sum("id"))
    (first_file,) = first_df.inputFiles()
    second_df, metrics = store.advance(
        first_df.selectExpr("id * 2 AS id"), total=F.sum("id")
    )
    assert metrics == {"total": 6} and second_df.count() == 3
    assert not Path(first_file.removeprefix("file://")).exists()
