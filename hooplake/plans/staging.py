"""Staging layer: cast one run date's raw rows and add keys. Each run overwrites the previous one."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.functions.dates import RUN_DATE, parse_run_date
from hooplake.plans.entities import GAME, GAME_STAT, PLAYER, TEAM, Entity
from hooplake.plans.layers import RAW, STAGING
from hooplake.plans.templates import (
    resolve_identifier,
    run_template,
    extract_source_tables,
)
from hooplake.session import with_lenient_casts
from hooplake.sources.exports import TEAM_HISTORIES
from hooplake.sources.history import read_table, run_dates
from hooplake.sources.warehouse import Table, Warehouse

TEAM_ERAS_TEMPLATE = """
SELECT DISTINCT
    hash(teamid) AS team_id,
    teamid AS team_number,
    teamcity AS team_city,
    teamname AS team_name,
    league,
    try_cast(try_cast(seasonfounded AS DOUBLE) AS INT) AS first_season,
    try_cast(try_cast(seasonactivetill AS DOUBLE) AS INT) AS last_season,
    dwh_date
FROM {schema}.TeamHistories
WHERE dwh_date = DATE '{dwh_date}'
"""


def stage_entity(
    entity: Entity, run_date: date | str, source: DataFrame, target: Table
) -> None:
    """Stage the entity's raw rows for the run date and overwrite ``target`` with the result."""
    day = parse_run_date(run_date)
    target.replace(entity.stage_day(day, {entity.export.name: source}), run_dates=[day])


def stage_with_sql(
    template: str,
    run_date: date | str,
    source_namespace: str,
    target: Table,
    lenient_casts: bool = False,
) -> None:
    """Run a SQL template against a namespace's tables and overwrite ``target`` with the result.

    See :mod:`hooplake.plans.templates` for the template syntax. Every source table must already be
    loaded for the run date. With ``lenient_casts``, a plain cast returns null for unparseable strings
    regardless of the session's settings.
    """
    day, warehouse = parse_run_date(run_date), target.warehouse
    if lenient_casts:
        warehouse = Warehouse(with_lenient_casts(warehouse.spark), str(warehouse.root))
    table_names = [table.name for table in warehouse.tables(source_namespace)]
    sources = {
        name: warehouse.table(
            f"{source_namespace}.{resolve_identifier(name, table_names) or name}"
        ).read_run(day)
        for name in extract_source_tables(template)
    }
    target.replace(run_template(template, day, sources), run_dates=[day])


def _stage_latest(
    entity: Entity, spark: SparkSession, data_dir: str, warehouse: str | None
) -> DataFrame:
    raw = entity.history(spark, data_dir)
    dates = run_dates(raw)
    if not dates:
        return entity.stage(raw)
    target = Warehouse(spark, warehouse).table(f"{STAGING}.{entity.name}")
    stage_entity(entity, dates[-1], raw, target)
    return target.read()


def stage_teams(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Stage the distinct team, name and city combinations from the latest run date's per-game team rows.

    A renamed, relocated or misspelled team has multiple rows with the same ``team_id``.
    """
    return _stage_latest(TEAM, spark, data_dir, warehouse)


def stage_games(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Stage the latest run date's games, with hashed game and team keys.

    All raw rows are kept, including duplicates. Unparseable dates and attendance values become null.
    """
    return _stage_latest(GAME, spark, data_dir, warehouse)


def stage_player_stats(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Stage the latest run date's box-score lines, keyed by player and game.

    All raw rows are kept, including duplicates. Unparseable stats become null, and only a ``win`` value of
    exactly ``1`` counts as a win.
    """
    return _stage_latest(GAME_STAT, spark, data_dir, warehouse)


def stage_players(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Stage the latest run date's players, with full names, metric measurements and position lists.

    The ``is_`` flags accept any string representation of true, while ``playing_positions`` includes only
    positions whose raw value is exactly ``True``.
    """
    return _stage_latest(PLAYER, spark, data_dir, warehouse)


def stage_sql_template(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Stage the latest team histories, which no entity reads, using a SQL template.

    This is an example of using :func:`stage_with_sql` to add a table with SQL alone.
    """
    histories = read_table(spark, data_dir, TEAM_HISTORIES.history)
    dates = run_dates(histories)
    if not dates:
        return run_template(
            TEAM_ERAS_TEMPLATE, date.max, {TEAM_HISTORIES.name: histories}
        )
    store = Warehouse(spark, warehouse)
    latest = histories.filter(F.col(RUN_DATE) == dates[-1])
    store.table(f"{RAW}.{TEAM_HISTORIES.name}").replace(latest, run_dates=dates[-1:])
    target = store.table(f"{STAGING}.team_era")
    stage_with_sql(TEAM_ERAS_TEMPLATE, dates[-1], RAW, target)
    return target.read()
