"""Build production tables from the raw history instead of from landed files."""

from datetime import date
from functools import partial
from itertools import batched, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.errors import Refusal
from hooplake.functions.dates import RUN_DATE
from hooplake.operators.merge import MAX_DELIVERIES
from hooplake.operators.shapes import create_literal_df, union_all
from hooplake.plans.entities import ENTITIES, GAME, GAME_STAT, PLAYER, TEAM, Entity
from hooplake.plans.layers import PROD
from hooplake.plans.newest import upsert_latest
from hooplake.plans.production import (
    AmbiguousMergeError,
    MergeReport,
    merge_run_date,
    merge_run_dates,
    rollback_last_run,
)
from hooplake.session import CONCURRENT_WRITER_SETTINGS, run_concurrently, with_settings
from hooplake.sources.history import run_dates
from hooplake.sources.scratch import materialize
from hooplake.sources.warehouse import Table, Warehouse

STRICT_OUTCOME_SCHEMA = "entity string, dwh_date date, outcome string, staged_rows bigint, ambiguous_keys bigint, rows_after bigint"


def staged_history(entity: Entity, spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entity's staged rows for all run dates, materialized for reuse if staging deduplicates."""
    staged = entity.stage(entity.history(spark, data_dir))
    return materialize(staged) if entity.distinct else staged


def rollback_for_pending_dates(staged: DataFrame, target: Table) -> list[date]:
    """Roll back merges that conflict with late-arriving dates and return the pending dates, oldest first.

    A late-arriving date would overwrite newer values, so merges of later dates are rolled back and those
    dates become pending again. Raises ``Refusal`` before any rollback if ``staged`` is missing one of them.
    """
    staged_dates = run_dates(staged)
    merges = [version.run_dates for version in target.lineage()]
    pending = set(staged_dates).difference(*merges)
    earliest = min(pending, default=date.max)
    newer_indices = [
        index
        for index, merged in enumerate(merges)
        if any(day > earliest for day in merged)
    ]
    if not newer_indices:
        return sorted(pending)
    to_roll_back = merges[: newer_indices[-1] + 1]
    retained = merges[newer_indices[-1] + 1 :]
    if missing_dates := set().union(*to_roll_back).difference(staged_dates):
        raise Refusal(
            f"{earliest} is late for {target}, and {min(missing_dates)} is not there to be merged again"
        )
    for _ in groupby(to_roll_back):
        rollback_last_run(target, several_dates=True)
    return sorted(set(staged_dates).difference(*retained))


def merge_history(staged: DataFrame, target: Table, key: str) -> DataFrame:
    """Merge all pending run dates into the target table, oldest first, and return its rows.

    The latest date is merged separately so that it can be rolled back on its own. Earlier dates are
    merged in batches of up to ``MAX_DELIVERIES``.
    """
    pending_dates = rollback_for_pending_dates(staged, target)
    for batch in batched(pending_dates[:-1], MAX_DELIVERIES):
        merge_run_dates(batch, staged, target, key)
    if pending_dates:
        merge_run_date(pending_dates[-1], staged, target, key)
    return target.read_or_empty(staged.schema)


def merge_history_strictly(
    staged: DataFrame, target: Table, key: str
) -> list[MergeReport]:
    """Merge each pending run date atomically, continuing past dates rejected for ambiguous keys."""

    def try_merge(day: date) -> MergeReport:
        try:
            return merge_run_date(day, staged, target, key, strict=True)
        except AmbiguousMergeError as error:
            return error.report

    return [try_merge(day) for day in rollback_for_pending_dates(staged, target)]


def _upsert_entity(
    entity: Entity, spark: SparkSession, data_dir: str, warehouse: str | None
) -> DataFrame:
    target = Warehouse(spark, warehouse).table(f"{PROD}.{entity.name}")
    return merge_history(staged_history(entity, spark, data_dir), target, entity.key)


def prod_upsert_teams(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert each pending run date into the production team table on ``team_id``.

    An existing team staged under two names on one date is an ambiguous match: it is left unchanged and both
    staged rows are quarantined. Returns the table.
    """
    return _upsert_entity(TEAM, spark, data_dir, warehouse)


def prod_upsert_games(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert each pending run date into the production game table on ``game_id``.

    A correction replaces the entire existing row and moves it to the correction's partition. Returns the
    table.
    """
    return _upsert_entity(GAME, spark, data_dir, warehouse)


def prod_upsert_player_stats(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert each pending run date into the production box-score table on ``id``.

    The key is a hash of the player and game ids; all lines missing either id share one key. Returns the
    table.
    """
    return _upsert_entity(
        GAME_STAT, with_settings(spark, CONCURRENT_WRITER_SETTINGS), data_dir, warehouse
    )


def prod_upsert_players(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert each pending run date into the production player table on ``player_id``.

    Players missing from later exports are retained under the run date they were last seen. Returns the table.
    """
    return _upsert_entity(PLAYER, spark, data_dir, warehouse)


def upsert_nullable_key(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert players on the natural key ``player_number``, which avoids hash collisions.

    Null keys never match, so rows without a number are inserted again for each run date.
    """
    target = Warehouse(spark, warehouse).table(f"{PROD}.player_by_number")
    return merge_history(
        staged_history(PLAYER, spark, data_dir), target, "player_number"
    )


def prod_rollback_last_run(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Bring the production player table up to date, then roll back the latest run date's merge.

    Use this to recover from a bad export. The previous version's files are retained, so the rollback
    rereads no raw data and is atomic for readers.
    """
    staged = staged_history(PLAYER, spark, data_dir)
    target = Warehouse(spark, warehouse).table(f"{PROD}.{PLAYER.name}")
    merge_history(staged, target, PLAYER.key)
    if target.exists():
        rollback_last_run(target)
    return target.read_or_empty(staged.schema)


def prod_first_load(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Create missing production tables from their earliest run dates and return key counts per table.

    The initial load is insert-only, so duplicate keys in staging are stored as duplicates.
    """
    store = Warehouse(spark, warehouse)

    def load_and_read_keys(entity: Entity) -> DataFrame:
        raw = entity.history(spark, data_dir)
        staged = entity.stage(raw)
        target = store.table(f"{PROD}.{entity.name}")
        if not target.exists() and (dates := run_dates(raw)):
            merge_run_date(dates[0], staged, target, entity.key)
        target_df = target.read_or_empty(staged.schema)
        return target_df.select(
            F.lit(entity.name).alias("entity"), RUN_DATE, F.col(entity.key).alias("key")
        )

    keys = union_all(
        run_concurrently(
            spark, [partial(load_and_read_keys, entity) for entity in ENTITIES]
        )
    )
    key_counts = keys.groupBy("entity", RUN_DATE, "key").agg(
        F.count("*").alias("copies")
    )
    return key_counts.groupBy("entity", RUN_DATE).agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("key_count"),
        F.count_if(F.col("copies") > 1).alias("repeated_keys"),
        F.sum(F.col("copies") * F.col("key")).alias("key_sum"),
    )


def upsert_strict_refusal(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build the four production tables with an all-or-nothing merge per run date and report each outcome.

    This follows SQL ``MERGE`` semantics: a single ambiguous key rejects the entire date. The report shows
    how many dates that policy would reject.
    """
    store = Warehouse(spark, warehouse)

    def merge_and_report(entity: Entity) -> DataFrame:
        target = store.table(f"{PROD}.{entity.name}")
        rows = []
        row_count = target.read().count() if target.exists() else 0
        for report in merge_history_strictly(
            staged_history(entity, spark, data_dir), target, entity.key
        ):
            (day,), counts = report.run_dates, report.counts
            row_count += 0 if report.outcome == "refused" else counts.inserted_rows
            rows.append(
                (
                    entity.name,
                    day,
                    report.outcome,
                    counts.staged_rows,
                    counts.ambiguous_keys,
                    row_count,
                )
            )
        return create_literal_df(spark, rows, STRICT_OUTCOME_SCHEMA)

    return union_all(
        run_concurrently(
            spark, [partial(merge_and_report, entity) for entity in ENTITIES]
        )
    )


def upsert_latest_wins(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert the latest row per game, applying run dates in arrival order.

    Unlike the daily merge, this has no ambiguous keys, and a late-arriving older export cannot overwrite a
    newer one.
    """
    staged = GAME.stage(GAME.history(spark, data_dir), "row_id")
    target = Warehouse(spark, warehouse).table(f"{PROD}.game_latest")
    min_row_id_by_date = dict(staged.groupBy(RUN_DATE).agg(F.min("row_id")).collect())
    for day in sorted(min_row_id_by_date, key=min_row_id_by_date.get):
        upsert_latest(staged.filter(F.col(RUN_DATE) == day), target, [GAME.key])
    return target.read_or_empty(staged.schema).drop("row_id")
