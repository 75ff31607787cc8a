"""Diff two versions of a table, for review before rolling back a merge."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.errors import InvalidDefinitionError
from hooplake.functions.dates import RUN_DATE
from hooplake.functions.keys import fingerprint
from hooplake.operators.shapes import quoted
from hooplake.plans.entities import PLAYER
from hooplake.plans.layers import PROD
from hooplake.plans.production import find_rollback_version
from hooplake.plans.rebuild import merge_history, staged_history
from hooplake.sources.warehouse import Table, Version, Warehouse


def find_changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return non-null keys that were ``inserted``, ``deleted`` or ``changed``, ignoring run date changes.

    ``changed_columns`` lists the columns whose values differ between the key's old and new rows.
    """
    value_columns = [
        name for name in after.columns if name.lower() not in (key.lower(), RUN_DATE)
    ]

    def checksum(name: str, date_column: str) -> Column:
        return F.sum(
            F.when(
                F.isnotnull(date_column), fingerprint(quoted(name)).cast("decimal(20)")
            )
        )

    column_diffs = [
        F.when(checksum(name, "old_date") != checksum(name, "new_date"), name)
        for name in value_columns
    ]
    diff_df = (
        before.withColumnRenamed(RUN_DATE, "old_date")
        .unionByName(
            after.withColumnRenamed(RUN_DATE, "new_date"), allowMissingColumns=True
        )
        .filter(F.isnotnull(quoted(key)))
        .groupBy(quoted(key))
        .agg(
            F.concat_ws(",", *column_diffs).alias("differing"),
            *[F.max(name).alias(name) for name in ("old_date", "new_date")],
        )
    )
    change_type = (
        F.when(F.isnull("old_date"), "inserted")
        .when(F.isnull("new_date"), "deleted")
        .when(F.col("differing") != "", "changed")
    )
    return diff_df.filter(change_type.isNotNull()).select(
        quoted(key),
        change_type.alias("change_type"),
        F.when(change_type == "changed", F.col("differing")).alias("changed_columns"),
        "old_date",
        "new_date",
    )


def diff_table_versions(
    table: Table, older: Version | None, newer: Version, key: str
) -> DataFrame:
    """Run :func:`find_changed_keys` on two versions of a table, pruning the partitions they share."""
    if newer.partition_by != RUN_DATE:
        raise InvalidDefinitionError(f"table {table} is not partitioned by {RUN_DATE}")
    older = older or replace(newer, folders=[])
    run_dates = {*older.stored_dates(), *newer.stored_dates()}
    partition_filter = F.col(RUN_DATE).isin(
        [
            day
            for day in run_dates
            if {*older.folders_of([day])} != {*newer.folders_of([day])}
        ]
    )
    return find_changed_keys(
        table.read(older).filter(partition_filter),
        table.read(newer).filter(partition_filter),
        key,
    )


def prod_last_merge_changes(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Update the production player table and list the players inserted or changed by its latest merge."""
    target = Warehouse(spark, warehouse).table(f"{PROD}.{PLAYER.name}")
    merged_df = merge_history(
        staged_history(PLAYER, spark, data_dir), target, PLAYER.key
    )
    if not target.exists():
        return find_changed_keys(merged_df, merged_df, PLAYER.key)
    return diff_table_versions(
        target, find_rollback_version(target), target.require(), PLAYER.key
    )
