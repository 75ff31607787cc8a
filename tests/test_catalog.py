"""Test session catalog tables. No built-in Spark format supports MERGE, so coverage stops at issuing that statement."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from hooplake.cli.parser import main
from hooplake.errors import (
    InvalidDefinitionError,
    InvalidRunDateError,
    MissingExportError,
    MissingTableError,
)
from hooplake.operators.shapes import create_literal_df
from hooplake.plans.catalog import merge_into_catalog
from hooplake.plans.catalog_layers import (
    load_raw_tables,
    merge_tables,
    stage_table_with_sql,
    stage_tables,
)
from hooplake.plans.entities import GAME
from hooplake.plans.production import AmbiguousMergeError
from hooplake.plans.staging import stage_with_sql
from hooplake.sources.landing import Landing
from tests.crashes import SimulatedCrash
from tests.support import assert_same_rows, day, write_landing_files, session_with

ROWS = [(1, "a", day(1)), (1, "b", day(2)), (1, "c", day(2)), (1, "d", day(3))]


def test_merge_creates_table_then_rejects_ambiguous_and_unsupported_merges(spark):
    source_df = create_literal_df(spark, ROWS, "id int, text string, dwh_date date")

    def merge(day_of_month: int):
        return merge_into_catalog(
            day(day_of_month), source_df, "spark_catalog.shared.thing", "id", "parquet"
        )

    assert merge(1).outcome == "created"
    with pytest.raises(AmbiguousMergeError):
        merge(2)
    with pytest.raises(InvalidDefinitionError, match="cannot merge rows"):
        merge(3)
    assert_same_rows(spark.table("shared.thing"), ROWS[:1])
    assert spark.sql("SHOW PARTITIONS shared.thing").collect() == [
        ("dwh_date=2025-03-01",)
    ]


def test_interrupted_merge_completes_on_retry(spark, tmp_path):
    write_landing_files(tmp_path, day(1), Games="gameId,gameType\n1,Cup\n2,Cup")
    write_landing_files(
        tmp_path, day(2), Games="gameId,gameType\n1,Final\n2,A\n2,B\n3,New"
    )
    (config_path := tmp_path / "pipeline.toml").write_text(
        'exports = ["Games"]\nentities = ["game"]'
    )

    def run(day_of_month: int, *options: str) -> int:
        common_args = [
            "--landing",
            str(tmp_path),
            "--pipeline",
            str(config_path),
            "--prefix",
            "cup_",
        ]
        return main(
            [
                "run-catalog",
                "--run-date",
                str(day(day_of_month)),
                *common_args,
                *options,
            ]
        )

    def save_or_crash(
        writer: DataFrameWriter, name: str, *options, save=DataFrameWriter.saveAsTable
    ) -> None:
        if name == "`cup_prod`.`game`":
            raise SimulatedCrash
        save(writer, name, *options)

    assert (run(1), run(2, "--strict")) == (0, 1)
    with patch.object(DataFrameWriter, "saveAsTable", save_or_crash), pytest.raises(
        SimulatedCrash
    ):
        run(2)
    merge_tables(spark, day(2), "cup_staging", "cup_prod", [GAME])
    prod_df, quarantine_df = [
        spark.table(f"cup_prod{suffix}.game")["game_type", "dwh_date"]
        for suffix in ("", "_quarantine")
    ]
    assert_same_rows(prod_df, [("Final", day(2)), ("Cup", day(1)), ("New", day(2))])
    assert_same_rows(quarantine_df, [("A", day(2)), ("B", day(2))])
    assert [table.name for table in spark.catalog.listTables("cup_prod", "game*")] == [
        "game"
    ]
    with pytest.raises(MissingTableError, match="2025-03-01"):
        stage_tables(spark, day(1), "cup_raw", "cup_staging", [GAME])


@pytest.mark.parametrize(
    "run_date, refusal",
    [("1 March", InvalidRunDateError), (day(1), MissingExportError)],
)
def test_invalid_load_fails_before_writing(spark, tmp_path, run_date, refusal):
    write_landing_files(tmp_path, day(1), Games="gameId\n1")
    with pytest.raises(refusal):
        load_raw_tables(run_date, Landing(spark, str(tmp_path)), "never_made")
    assert not spark.catalog.databaseExists("never_made")


def test_lenient_casts_are_opt_in_and_leave_session_conf_unchanged(spark, warehouse):
    session = session_with(
        spark,
        {"spark.sql.ansi.enabled": "true", "spark.sql.session.timeZone": "Asia/Tokyo"},
    )
    dirty_df = create_literal_df(
        session, [("n/a", day(1)), ("1", day(1))], "text string, dwh_date date"
    )
    dirty_df.write.saveAsTable("default.dirty")
    warehouse.table("raw.dirty").replace(dirty_df)
    casts = ", ".join(
        f"CAST(text AS {dtype}) AS as_{dtype}"
        for dtype in ("double", "int", "date", "boolean")
    )
    template = (
        f"SELECT {casts}, current_timezone() AS zone, dwh_date FROM {{schema}}.dirty"
    )
    original_conf = session.conf.getAll

    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        stage_with_sql(template, day(1), "raw", warehouse.table("staging.typed"))
    stage_with_sql(
        template, day(1), "raw", warehouse.table("staging.typed"), lenient_casts=True
    )
    stage_table_with_sql(
        session, template, day(1), "default", "own_staging.typed", lenient_casts=True
    )
    typed_df = session.table("own_staging.typed")
    assert_same_rows(
        typed_df,
        [
            (*[None] * 4, "Asia/Tokyo", day(1)),
            (1.0, 1, None, True, "Asia/Tokyo", day(1)),
        ],
    )
    assert_same_rows(
        warehouse.table("staging.typed").read().drop("zone"), typed_df.drop("zone")
    )
    assert session.conf.getAll == original_conf
