"""Table maintenance: recovering quarantined rows, compacting small files and finding unreferenced folders."""

from datetime import date
from itertools import islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hooplake.functions.dates import RUN_DATE
from hooplake.operators.joins import lookup_join
from hooplake.operators.merge import plan_merge
from hooplake.plans.entities import GAME
from hooplake.plans.layers import PROD
from hooplake.plans.production import get_quarantine_table
from hooplake.plans.rebuild import merge_history, staged_history
from hooplake.sources.scratch import materialize, create_work_folder
from hooplake.sources.warehouse import Table, Warehouse

SMALL_FILE_BYTES = 16 * 1024 * 1024


def find_recoverable_rows(
    quarantined_df: DataFrame, target_df: DataFrame, key: str
) -> DataFrame:
    """Return the latest conflict-free quarantined row per key, unless a later run superseded it in the target."""
    distinct_df = quarantined_df.distinct()
    unambiguous_keys = distinct_df.groupBy(key, RUN_DATE).count().filter("count = 1")
    stored_dates = target_df.groupBy(key).agg(F.max(RUN_DATE).alias("stored_date"))
    recoverable_keys = (
        unambiguous_keys.withColumn(
            "latest", F.max(RUN_DATE).over(Window.partitionBy(key))
        )
        .join(stored_dates, key)
        .filter(
            (F.col(RUN_DATE) == F.col("latest"))
            & (F.col(RUN_DATE) >= F.col("stored_date"))
        )
    )
    return lookup_join(
        distinct_df,
        recoverable_keys.select(key, RUN_DATE),
        [key, RUN_DATE],
        "left_semi",
    )


def recover_quarantined(target: Table, key: str) -> int:
    """Merge rows that were quarantined only as exact duplicates, and return the number of keys recovered.

    Most keys are quarantined because an export contained exact duplicates. Those rows are deduplicated,
    merged and removed from quarantine, leaving the real conflicts for manual review.
    """
    quarantine = get_quarantine_table(target)
    base = target.require()
    quarantine_version = quarantine.current()
    if quarantine_version is None:
        return 0
    target_df = target.read(base)
    quarantined_df = quarantine.read(quarantine_version)
    with create_work_folder(target.spark) as folder:
        recovered_df = materialize(
            find_recoverable_rows(quarantined_df, target_df, key), folder
        )
        plan = plan_merge(target_df, recovered_df, key, folder)
        if plan.counts.staged_rows:
            # Commit the target first: a failure between commits loses no data, and a retry recovers the rows again.
            target.revise(base, add=plan.rows, drop=plan.rewritten_dates)
            remaining_df = lookup_join(
                quarantined_df,
                recovered_df.select(key, RUN_DATE),
                [key, RUN_DATE],
                "left_anti",
            )
            quarantine.replace(remaining_df, origin=target.state())
    return plan.counts.staged_rows


def compact(table: Table) -> list[date]:
    """Compact run-date partitions with multiple small files into fewer, evenly sized files; return their dates."""
    base = table.require()

    def is_fragmented(day: date) -> bool:
        folders = [table.data / folder for folder in base.folders_of([day])]
        file_count = sum(folder.file_count() for folder in folders)
        return (
            file_count > 1
            and sum(folder.size() for folder in folders) / file_count < SMALL_FILE_BYTES
        )

    if days := list(filter(is_fragmented, base.stored_dates())):
        rows = table.read(base).filter(F.col(RUN_DATE).isin(days))
        table.revise(base, add=rows.hint("rebalance", RUN_DATE), drop=days)
    return days


def find_unreferenced_folders(table: Table, keep_versions: int) -> list[str]:
    """List data folders not referenced by the latest versions, for a retention policy to remove.

    The result includes folders of in-progress writes, so call this only while the table has no active writers.
    """
    referenced = {
        folder
        for version in islice(table.lineage(), max(keep_versions, 1))
        for folder in version.folders
    }
    return [
        str(table.data / folder)
        for folder in table.written_folders()
        if folder not in referenced
    ]


def quarantine_recovery(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build the production game table, then recover the rows quarantined as exact duplicates.

    Returns the table after recovery. Games delivered with conflicting values remain in quarantine.
    """
    staged_df = staged_history(GAME, spark, data_dir)
    target = Warehouse(spark, warehouse).table(f"{PROD}.{GAME.name}")
    merge_history(staged_df, target, GAME.key)
    if target.exists():
        recover_quarantined(target, GAME.key)
    return target.read_or_empty(staged_df.schema)
