"""Streaming versions of the raw, staging and production loads."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.functions.dates import RUN_DATE
from hooplake.operators.joins import lookup_join
from hooplake.operators.shapes import quoted, union_all
from hooplake.plans.entities import GAME_STAT, TEAM, Entity
from hooplake.plans.layers import LIVE, LIVE_RAW, LIVE_STAGING, QUARANTINE
from hooplake.plans.newest import upsert_latest
from hooplake.session import run_concurrently
from hooplake.sources.exports import EXPORT_NAMES
from hooplake.sources.history import run_dates, stream_table
from hooplake.sources.records import parse_records, with_export_metadata
from hooplake.sources.scratch import materialize, create_work_folder
from hooplake.sources.warehouse import Table, Warehouse
from hooplake.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream


def run_landing_stream(
    records_df: DataFrame, warehouse: Warehouse, trigger: TriggerConfig = AVAILABLE_NOW
) -> None:
    """Append each landing record to the raw table for its file. Quarantine records with unrecognised paths."""

    def append_records(batch_df: DataFrame, name: str | None, batch_label: str) -> None:
        table = warehouse.table(
            f"{LIVE_RAW}.{name}" if name else f"{QUARANTINE}.stray_record"
        )
        if not table.came_from(batch_label):
            table_df = batch_df.filter(F.col("table_name").eqNullSafe(name))
            with create_work_folder(warehouse.spark) as folder:
                table.append(
                    (
                        parse_records(table_df, folder)
                        if name
                        else table_df.drop("table_name")
                    ),
                    batch_label,
                )

    def apply_batch(batch_df: DataFrame, batch_label: str) -> None:
        batch_df.persist()
        try:
            table_names = batch_df.select("table_name").distinct().collect()
            run_concurrently(
                warehouse.spark,
                [
                    partial(append_records, batch_df, name, batch_label)
                    for (name,) in table_names
                ],
            )
        finally:
            batch_df.unpersist()

    run_stream(
        with_export_metadata(records_df), warehouse, LIVE_RAW, apply_batch, trigger
    )


def run_deduplication_stream(
    staged_df: DataFrame, target: Table, trigger: TriggerConfig = AVAILABLE_NOW
) -> None:
    """Deduplicate the stream and append the rows that are not already in the target table.

    Each batch is compared only with the existing partitions for its run dates, so the cost
    does not grow with the table, unlike the state of a streaming ``dropDuplicates``.
    """

    def apply_batch(batch_df: DataFrame, batch_label: str) -> None:
        base = target.current()
        new_df = batch_df.distinct()
        with create_work_folder(target.spark) as folder:
            if base:
                new_df = materialize(new_df, folder)
                existing_df = target.read(base).filter(
                    F.col(RUN_DATE).isin(run_dates(new_df))
                )
                new_df = lookup_join(
                    new_df, existing_df, new_df.columns, "left_anti", match_nulls=True
                )
            target.publish(target.prepare(base, add=new_df, origin=batch_label))

    run_stream(staged_df, target.warehouse, str(target), apply_batch, trigger)


def run_upsert_stream(
    entity: Entity,
    raw_df: DataFrame,
    target: Table,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Stage a stream of raw rows that have a ``row_id`` and upsert the latest row for each primary key."""

    def apply_batch(batch_df: DataFrame, batch_label: str) -> None:
        upsert_latest(batch_df, target, [entity.key], origin=batch_label)

    run_stream(
        entity.stage(raw_df, "row_id"),
        target.warehouse,
        str(target),
        apply_batch,
        trigger,
    )


def stream_landing_to_raw(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Load landing records into the five raw tables, and count rows and non-null fields per table and run date.

    Unlike the daily load, this retains all run dates and does not wait for a complete delivery. Each
    record is parsed using its own header and written exactly once.
    """
    target_warehouse = Warehouse(spark, warehouse)
    run_landing_stream(
        stream_table(spark, data_dir, "landing_records", trigger.files_per_batch),
        target_warehouse,
        trigger,
    )

    def count_non_null_fields(name: str) -> DataFrame:
        raw_df = target_warehouse.table(f"{LIVE_RAW}.{name}").read_or_empty(
            f"{RUN_DATE} date"
        )
        non_null_flags = [
            F.isnotnull(quoted(column)).cast("int")
            for column in raw_df.drop(RUN_DATE).columns
        ]
        return raw_df.select(
            F.lit(name).alias("table_name"),
            RUN_DATE,
            sum(non_null_flags, F.lit(0)).alias("filled"),
        )

    return (
        union_all(map(count_non_null_fields, EXPORT_NAMES))
        .groupBy("table_name", RUN_DATE)
        .agg(F.count("*").alias("row_count"), F.sum("filled").alias("filled_count"))
    )


def stream_distinct_teams(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stage the distinct team rows for each run date from the stream of per-game team rows.

    For any given date, the result matches the output of the daily staging step.
    """
    staged_df = TEAM.project(
        stream_table(spark, data_dir, TEAM.export.history, trigger.files_per_batch)
    )
    target = Warehouse(spark, warehouse).table(f"{LIVE_STAGING}.{TEAM.name}")
    run_deduplication_stream(staged_df, target, trigger)
    return target.read_or_empty(staged_df.schema)


def stream_upsert_player_stats(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stage box-score lines as they arrive and upsert the latest version of each into the production table.

    A late-arriving older row never overwrites a newer one, so the result does not depend on micro-batch
    boundaries.
    """
    lines_df = stream_table(
        spark, data_dir, GAME_STAT.export.history, trigger.files_per_batch
    )
    target = Warehouse(spark, warehouse).table(f"{LIVE}.{GAME_STAT.name}")
    run_upsert_stream(GAME_STAT, lines_df, target, trigger)
    return target.read_or_empty(GAME_STAT.stage(lines_df).schema).drop("row_id")
