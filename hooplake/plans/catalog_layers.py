"""The raw, staging and production layers as session catalog tables that SQL users can query by name.

Each layer references the upstream layer only by its namespace. The tables are plain Parquet, so writes are not
atomic: a reader may see a partially written table. Raw and staging jobs can simply be rerun after a failure.
A merge first saves its output partitions to a pending table, from which the next merge can complete an
interrupted commit, so no production row is lost or duplicated.
"""

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.errors import MissingTableError
from hooplake.functions.dates import RUN_DATE, parse_run_date
from hooplake.operators.merge import plan_merge
from hooplake.operators.shapes import create_empty_df, quoted, union_all
from hooplake.plans.catalog import ensure_namespace, quote_identifier
from hooplake.plans.entities import ENTITIES, GAME, Entity
from hooplake.plans.layers import PROD, RAW, STAGING
from hooplake.plans.production import (
    AmbiguousMergeError,
    MergeReport,
    align_to_target_schema,
)
from hooplake.plans.raw import read_export
from hooplake.plans.runs import land_first_and_last
from hooplake.plans.templates import run_template, extract_source_tables
from hooplake.session import run_concurrently, with_lenient_casts
from hooplake.sources.exports import EXPORT_NAMES
from hooplake.sources.history import read_table, run_dates
from hooplake.sources.landing import Landing
from hooplake.sources.scratch import create_work_folder
from hooplake.sources.warehouse import Warehouse

QUARANTINE_SUFFIX = "_quarantine"
PENDING_SUFFIX = "_pending"
COLUMN_SCHEMA = (
    "layer string, table_name string, column_name string, data_type string, is_partition boolean, "
    "row_count bigint, latest_rows bigint, filled_count bigint"
)
PLAIN_CAST_TEMPLATE = """
SELECT
    hash(gameid) AS game_id,
    CAST(gamedate AS DATE) AS game_date,
    hash(hometeamid) AS home_team_id,
    hash(awayteamid) AS away_team_id,
    gametype AS game_type,
    CAST(CAST(attendance AS DOUBLE) AS INT) AS attendance,
    dwh_date
FROM {schema}.games
WHERE dwh_date = DATE '{dwh_date}'
"""


def load_raw_tables(
    run_date: date | str,
    landing: Landing,
    namespace: str,
    exports: Sequence[str] = EXPORT_NAMES,
) -> None:
    """Overwrite each export's raw table with its file for the run date. Nothing is loaded if a file is missing."""
    day = parse_run_date(run_date)
    landing.require(day, exports)

    def load(name: str) -> None:
        _overwrite_table(read_export(landing, day, name), f"{namespace}.{name}")

    run_concurrently(landing.spark, [partial(load, name) for name in exports])


def stage_tables(
    spark: SparkSession,
    run_date: date | str,
    source: str,
    target: str,
    entities: Sequence[Entity] = ENTITIES,
) -> None:
    """Rebuild each entity's table in the ``target`` namespace from the raw tables in the ``source`` namespace."""
    day = parse_run_date(run_date)

    def stage(entity: Entity) -> None:
        raw_dfs = {
            name: _read_run(spark, f"{source}.{name}", day) for name in entity.sources
        }
        _overwrite_table(entity.stage_day(day, raw_dfs), f"{target}.{entity.name}")

    run_concurrently(spark, [partial(stage, entity) for entity in entities])


def stage_table_with_sql(
    spark: SparkSession,
    template: str,
    run_date: date | str,
    source: str,
    table: str,
    lenient_casts: bool = False,
) -> None:
    """Overwrite ``table`` with the result of a SQL template run against the tables in the ``source`` namespace.

    With ``lenient_casts``, a plain ``CAST`` returns null for malformed strings, regardless of the session's settings.
    """
    day = parse_run_date(run_date)
    session = with_lenient_casts(spark) if lenient_casts else spark
    raw_dfs = {
        name: _read_run(session, f"{source}.{name}", day)
        for name in extract_source_tables(template)
    }
    _overwrite_table(run_template(template, day, raw_dfs), table)
    spark.catalog.refreshTable(quote_identifier(table))


def merge_tables(
    spark: SparkSession,
    run_date: date | str,
    source: str,
    target: str,
    entities: Sequence[Entity] = ENTITIES,
    strict: bool = False,
) -> list[MergeReport]:
    """Upsert each entity's table from the ``source`` namespace into ``target``, creating the table if needed.

    See :mod:`hooplake.operators.merge` for the merge semantics. Rows with ambiguous keys are written to
    ``<target>_quarantine`` or, if ``strict`` is set, abort the merge of their table.
    """
    day = parse_run_date(run_date)
    return run_concurrently(
        spark,
        [
            partial(_merge_entity, spark, entity, day, source, target, strict)
            for entity in entities
        ],
    )


def _merge_entity(
    spark: SparkSession,
    entity: Entity,
    day: date,
    source: str,
    target: str,
    strict: bool,
) -> MergeReport:
    table = f"{target}.{entity.name}"
    quarantine_table = f"{target}{QUARANTINE_SUFFIX}.{entity.name}"
    staged_df = _read_run(spark, f"{source}.{entity.name}", day).filter(
        F.col(RUN_DATE) == day
    )
    _commit_pending_merge(spark, table)
    target_df = (
        spark.table(quote_identifier(table)) if _table_exists(spark, table) else None
    )
    staged_df = align_to_target_schema(
        staged_df, entity.key, (staged_df if target_df is None else target_df).schema
    )
    with create_work_folder(spark) as folder:
        plan = plan_merge(target_df, staged_df, entity.key, folder)
        if strict and plan.counts.ambiguous_keys:
            raise AmbiguousMergeError(MergeReport(table, [day], "refused", plan.counts))
        if plan.ambiguous_rows is not None or _table_exists(spark, quarantine_table):
            _overwrite_partitions(
                (
                    staged_df.limit(0)
                    if plan.ambiguous_rows is None
                    else plan.ambiguous_rows
                ),
                quarantine_table,
                [day],
            )
        if target_df is None:
            _overwrite_table(plan.rows, table)
            return MergeReport(table, [day], "created", plan.counts)
        retained_df = target_df.filter(
            F.col(RUN_DATE).isin({day} - {*plan.rewritten_dates})
        )
        dates = " ".join(map(str, {day, *plan.rewritten_dates}))
        pending_table = quote_identifier(table + PENDING_SUFFIX)
        pending_df = plan.rows.unionByName(retained_df)
        spark.sql(
            f"CREATE TABLE {pending_table} USING parquet COMMENT '{dates}' AS SELECT * FROM {{rows}}",
            rows=pending_df,
        )
    _commit_pending_merge(spark, table)
    return MergeReport(table, [day], "merged", plan.counts)


def _commit_pending_merge(spark: SparkSession, table: str) -> None:
    """Commit a pending merge, if any, by overwriting the partitions listed in its table comment. Idempotent."""
    if _table_exists(spark, table + PENDING_SUFFIX):
        pending_table = quote_identifier(table + PENDING_SUFFIX)
        days = [
            parse_run_date(day)
            for day in spark.catalog.getTable(pending_table).description.split()
        ]
        _overwrite_partitions(spark.table(pending_table), table, days)
        spark.sql(f"DROP TABLE {pending_table}")


def _table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(quote_identifier(table))


def _read_run(spark: SparkSession, table: str, day: date) -> DataFrame:
    """Read a table, requiring rows for the run date unless it is empty or has no run date column."""
    if not _table_exists(spark, table):
        raise MissingTableError(f"table {table} does not exist")
    df = spark.table(quote_identifier(table))
    if (
        RUN_DATE in df.columns
        and df.filter(F.col(RUN_DATE) == day).isEmpty()
        and not df.isEmpty()
    ):
        raise MissingTableError(f"table {table} has not been loaded for {day}")
    return df


def _overwrite_table(df: DataFrame, table: str) -> None:
    df.write.saveAsTable(
        ensure_namespace(df.sparkSession, table), "parquet", "overwrite", RUN_DATE
    )


def _overwrite_partitions(df: DataFrame, table: str, days: Collection[date]) -> None:
    spark = df.sparkSession
    if _table_exists(spark, table):
        partitions = ", ".join(f"PARTITION ({RUN_DATE} = '{day}')" for day in days)
        spark.sql(f"ALTER TABLE {quote_identifier(table)} DROP IF EXISTS {partitions}")
    df.write.saveAsTable(ensure_namespace(spark, table), "parquet", "append", RUN_DATE)


def _create_unique_namespace(store: Warehouse, layer: str) -> str:
    """Create an empty, uniquely named namespace located in the warehouse folder, and return its name."""
    name = f"{layer}_{uuid4().hex[:12]}"
    for suffix in ["", QUARANTINE_SUFFIX] if layer == PROD else [""]:
        folder = str(store.root / f"_catalog/{name}{suffix}")
        store.spark.sql(
            f"CREATE NAMESPACE {name}{suffix} LOCATION {{folder}}", folder=folder
        )
    return name


def _describe_columns(
    spark: SparkSession, layer: str, name: str, table: str, latest: date
) -> DataFrame:
    column_stats = [
        F.struct(
            *map(
                F.lit,
                [layer, name, column.name.lower(), column.dataType, column.isPartition],
            ),
            F.count("*"),
            F.count_if(F.col(RUN_DATE) == latest),
            F.count(quoted(column.name)),
        )
        for column in spark.catalog.listColumns(table)
    ]
    stats_array = (
        F.array(*column_stats).cast(f"array<struct<{COLUMN_SCHEMA}>>").alias("columns")
    )
    return spark.table(table).agg(stats_array).select(F.inline("columns"))


def catalog_layer_jobs(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Run the earliest and latest complete deliveries through the catalog layers, and profile every column.

    This is a trial run of ``run-catalog`` in three new namespaces, showing what SQL users would see there.
    """
    days, landing = land_first_and_last(read_table(spark, data_dir, "landing_records"))
    if not days:
        return create_empty_df(spark, COLUMN_SCHEMA)
    store = Warehouse(spark, warehouse)
    namespaces = {
        layer: _create_unique_namespace(store, layer) for layer in (RAW, STAGING, PROD)
    }
    for day in days:
        load_raw_tables(day, landing, namespaces[RAW])
        stage_tables(spark, day, namespaces[RAW], namespaces[STAGING])
        merge_tables(spark, day, namespaces[STAGING], namespaces[PROD])

    tables = [(RAW, name) for name in EXPORT_NAMES]
    tables += [(layer, entity.name) for layer in (STAGING, PROD) for entity in ENTITIES]
    tasks = [
        partial(
            _describe_columns,
            spark,
            layer,
            name,
            f"{namespaces[layer]}.{name}",
            days[-1],
        )
        for layer, name in tables
    ]
    return union_all(run_concurrently(spark, tasks))


def stage_lenient_template(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Stage the latest games from a catalog table using a SQL template whose plain casts tolerate malformed values.

    Unlike in :func:`~hooplake.plans.staging.stage_games`, an attendance of NaN becomes 0, and one outside
    the 32-bit integer range is clamped to the nearest limit.
    """
    games_df = GAME.history(spark, data_dir)
    store = Warehouse(spark, warehouse)
    source = _create_unique_namespace(store, "history")
    target = f"{_create_unique_namespace(store, STAGING)}.game_by_template"
    _overwrite_table(games_df, f"{source}.games")
    latest_run_date = max(run_dates(games_df), default=date.max)
    stage_table_with_sql(
        spark, PLAIN_CAST_TEMPLATE, latest_run_date, source, target, lenient_casts=True
    )
    return spark.table(target)
