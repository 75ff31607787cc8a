"""Run the daily pipeline over the deliveries in the landing log."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.functions.dates import RUN_DATE
from hooplake.functions.keys import wide_key
from hooplake.operators.shapes import create_empty_df, select_string_columns, union_all
from hooplake.plans.entities import ENTITIES, GAME, GAME_STAT, PLAYER, TEAM, Entity
from hooplake.plans.layers import PROD, RAW, STAGING
from hooplake.plans.pipeline import Pipeline
from hooplake.plans.raw import load_raw_layer
from hooplake.sources.exports import EXPORT_NAMES
from hooplake.sources.history import read_table
from hooplake.sources.landing import Landing
from hooplake.sources.records import land_records, landed_dates, filter_records
from hooplake.sources.warehouse import Warehouse


def read_entity_table(
    warehouse: Warehouse, entity: Entity, layer: str = PROD
) -> DataFrame:
    """Read an entity's table from a layer, or return an empty DataFrame if it does not exist yet."""
    table = warehouse.table(f"{layer}.{entity.name}")
    return (
        table.read()
        if table.exists()
        else entity.stage(create_empty_df(warehouse.spark, f"{RUN_DATE} date"))
    )


def summarize_layers(warehouse: Warehouse) -> DataFrame:
    """Return the row count and primary key sum per layer, table and run date as a load checksum."""

    def select_keys(layer: str, name: str, df: DataFrame, key_expr: str) -> DataFrame:
        return df.selectExpr(
            f"'{layer}' AS layer",
            f"'{name}' AS table_name",
            RUN_DATE,
            f"{key_expr} AS key",
        )

    raw_dfs = [
        select_keys(
            RAW,
            name,
            warehouse.table(f"{RAW}.{name}").read_or_empty(f"{RUN_DATE} date"),
            "int(NULL)",
        )
        for name in EXPORT_NAMES
    ]
    entity_dfs = [
        select_keys(
            layer, entity.name, read_entity_table(warehouse, entity, layer), entity.key
        )
        for layer in (STAGING, PROD)
        for entity in ENTITIES
    ]
    return (
        union_all(raw_dfs + entity_dfs)
        .groupBy("layer", "table_name", RUN_DATE)
        .agg(F.count("*").alias("row_count"), F.sum("key").alias("key_sum"))
    )


def land_first_and_last(
    records: DataFrame, export_names: Sequence[str] = EXPORT_NAMES
) -> tuple[list[date], Landing]:
    """Land the earliest and latest deliveries that contain the given exports; the two may be the same."""
    dates = landed_dates(records, export_names)
    boundary_dates = dates[:1] + dates[-1:]
    return boundary_dates, land_records(
        filter_records(records, boundary_dates, export_names)
    )


def daily_run(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load the earliest complete delivery, then the latest, and summarize each layer.

    Both deliveries are landed as CSV files and processed by :meth:`Pipeline.run`. The summary contains the
    row count and key sum per layer, table and run date, which serves as a checksum for comparing two
    loads.
    """
    dates, landing = land_first_and_last(read_table(spark, data_dir, "landing_records"))
    store = Warehouse(spark, warehouse)
    for day in dates:
        Pipeline().run(day, landing, store)
    return summarize_layers(store)


def backfill_run_dates(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Backfill all complete deliveries, oldest first, and list each production key with its run date.

    Use this to populate an empty warehouse. Dates with a missing file are skipped entirely, so the four
    tables always stay at the same date. ``row_count`` is the number of rows stored for the key.
    """
    records = read_table(spark, data_dir, "landing_records")
    landing = land_records(records)
    store = Warehouse(spark, warehouse)
    if dates := landing.run_dates():
        Pipeline().backfill(dates[0], dates[-1], landing, store)
    keys = union_all(
        read_entity_table(store, entity).select(
            F.lit(entity.name).alias("entity"),
            F.col(entity.key).alias("key_value"),
            RUN_DATE,
        )
        for entity in ENTITIES
    )
    return keys.groupBy("entity", "key_value").agg(
        F.count("*").alias("row_count"), F.max(RUN_DATE).alias(RUN_DATE)
    )


def backfill_wide_keys(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Backfill all complete deliveries with 64-bit keys and map each natural key to its surrogate key.

    This avoids the overwrites caused by 32-bit hash collisions. Most production tables do not store natural
    keys, so those are read from the landed files. Rows missing an id share one key, listed with null ids.
    """
    landing = land_records(read_table(spark, data_dir, "landing_records"))
    store = Warehouse(spark, warehouse)
    pipeline = Pipeline.from_settings({"key_bits": 64})
    dates = landing.run_dates()
    loaded_dates = (
        pipeline.backfill(dates[0], dates[-1], landing, store).loaded if dates else []
    )

    def build_key_map(entity: Entity) -> DataFrame:
        source_ids = [
            select_string_columns(landing.read(day, entity.export.name), entity.ids)
            for day in loaded_dates
        ]
        ids = union_all(
            [
                create_empty_df(spark, "teamid string, gameid string, personid string"),
                *source_ids,
            ]
        )
        ids = (
            ids.dropna(subset=entity.ids)
            .distinct()
            .withColumn("key_value", wide_key(*entity.ids))
        )
        foreign_keys = (
            {"player_key": "player_id", "game_key": "game_id"}
            if entity.name == GAME_STAT.name
            else {}
        )
        grouped = read_entity_table(store, entity).groupBy(
            F.col(entity.key).alias("key_value")
        )
        keys = grouped.agg(
            F.count("*").alias("row_count"),
            F.max(RUN_DATE).alias(RUN_DATE),
            *[F.max(column).alias(name) for name, column in foreign_keys.items()],
        )
        foreign_key_exprs = {
            name: F.when(F.isnotnull(entity.ids[0]), F.col(name))
            for name in foreign_keys
        }
        return keys.join(ids, "key_value", "left").withColumns(
            {"entity": F.lit(entity.name), **foreign_key_exprs}
        )

    return union_all(map(build_key_map, pipeline.entities)).select(
        "entity",
        "teamid",
        "gameid",
        "personid",
        "key_value",
        "player_key",
        "game_key",
        "row_count",
        RUN_DATE,
    )


def rerun_same_date(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load the earliest and latest box-score files, then rerun the latest to demonstrate idempotency.

    Schedulers retry, so a rerun must not change any rows. All three runs overwrite raw and staging and merge
    into the production table, which is returned.
    """
    pipeline = Pipeline.only(GAME_STAT)
    store = Warehouse(spark, warehouse)
    dates, landing = land_first_and_last(
        read_table(spark, data_dir, "landing_records"), pipeline.exports
    )
    for day in dates + dates[-1:]:
        pipeline.run(day, landing, store)
    return read_entity_table(store, GAME_STAT)


def resume_stopped_run(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Simulate an interruption after two merges of the latest run, resume it and return the player table.

    The earliest delivery is loaded in full first. The resumed run relies only on persisted state: it infers
    the completed steps from the tables and runs only the two remaining merges.
    """
    dates, landing = land_first_and_last(read_table(spark, data_dir, "landing_records"))
    pipeline = Pipeline()
    store = Warehouse(spark, warehouse)
    if dates:
        first_date, last_date = dates
        pipeline.run(first_date, landing, store)

        load_raw_layer(last_date, landing, store)
        pipeline.stage(last_date, store)
        Pipeline(entities=(TEAM, GAME)).merge(last_date, store)

        pipeline.run(last_date, landing, store, resume=True)
    return read_entity_table(store, PLAYER)
