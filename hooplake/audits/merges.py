"""Simulate the effect of every daily merge without executing it.

A merge's action on a key depends only on that key's own history. The history is therefore
aggregated to one row per key and run date, with map-side partial aggregation, and a window
over the reduced rows replays all merges at once.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hooplake.functions.dates import RUN_DATE
from hooplake.functions.keys import fingerprint
from hooplake.functions.nulls import total
from hooplake.operators.shapes import union_all
from hooplake.plans.entities import ENTITIES, GAME_STAT, Entity


def build_merge_log(entity: Entity, raw: DataFrame) -> DataFrame:
    """Return one row per key and run date, with the ``action`` that the merge takes.

    The action is ``inserted``, ``ambiguous``, ``changed`` or ``unchanged``. ``stored_rows`` is the key's
    row count in production, and ``stored_date`` is the run date of those rows before the merge.
    """
    staged_df = entity.stage(raw)
    row_hash = fingerprint(*[name for name in staged_df.columns if name != RUN_DATE])
    daily_keys_df = (
        staged_df.select(
            F.col(entity.key).alias("key_value"), RUN_DATE, row_hash.alias("content")
        )
        .groupBy("key_value", RUN_DATE)
        .agg(
            F.count("*").alias("staged_rows"),
            # Null when duplicates conflict, since any later update changes at least one of them.
            F.when(F.min("content") == F.max("content"), F.min("content")).alias(
                "content"
            ),
        )
    )
    key_window = Window.partitionBy("key_value").orderBy(RUN_DATE)
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    is_first = F.row_number().over(key_window) == 1
    is_applied = F.col("is_first") | (F.col("staged_rows") == 1)
    stored_hash = F.last(
        F.when(is_applied, F.struct("content")), ignorenulls=True
    ).over(preceding_window)["content"]
    action = (
        F.when(F.col("is_first"), "inserted")
        .when(~is_applied, "ambiguous")
        .when(stored_hash == F.col("content"), "unchanged")
        .otherwise("changed")
    )
    return daily_keys_df.withColumn("is_first", is_first).select(
        F.lit(entity.name).alias("entity"),
        "key_value",
        RUN_DATE,
        action.alias("action"),
        is_applied.alias("applied"),
        F.first("staged_rows").over(key_window).alias("stored_rows"),
        F.max(F.when(is_applied, F.col(RUN_DATE)))
        .over(preceding_window)
        .alias("stored_date"),
    )


def count_actions(merge_log: DataFrame) -> DataFrame:
    """Count merge actions per entity and run date, along with untouched keys and the resulting row count."""
    actions = ("inserted", "changed", "unchanged", "ambiguous")
    daily_counts_df = merge_log.groupBy("entity", RUN_DATE).agg(
        *[
            F.count_if(F.col("action") == action).alias(f"{action}_keys")
            for action in actions
        ],
        F.count("*").alias("staged_keys"),
        total(F.when(F.col("action") == "inserted", F.col("stored_rows"))).alias(
            "inserted_rows"
        ),
    )
    cumulative_window = Window.partitionBy("entity").orderBy(RUN_DATE)
    return daily_counts_df.select(
        "entity",
        RUN_DATE,
        *[f"{action}_keys" for action in actions],
        (F.sum("inserted_keys").over(cumulative_window) - F.col("staged_keys")).alias(
            "untouched_keys"
        ),
        F.sum("inserted_rows").over(cumulative_window).alias("rows_after"),
    )


def count_partition_moves(merge_log: DataFrame) -> DataFrame:
    """Count merged rows by target and source partition. The source partition is null for inserts."""
    return (
        merge_log.filter("applied")
        .groupBy(
            F.col(RUN_DATE).alias("to_date"), F.col("stored_date").alias("from_date")
        )
        .agg(F.sum("stored_rows").alias("row_count"))
    )


def merge_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, changed, unchanged, ambiguous and untouched keys for each daily merge.

    Returns one row per entity and run date. The five counts sum to the number of keys stored after the
    merge, and a sudden shift in their distribution is an early sign of a bad export.
    """
    merge_logs = [
        build_merge_log(entity, entity.history(spark, data_dir)) for entity in ENTITIES
    ]
    return count_actions(union_all(merge_logs))


def merge_partition_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the box-score rows that each merge moves from one run-date partition to another.

    Each partition that loses a row is rewritten, so this indicates merge cost. Inserts have a null
    ``from_date``.
    """
    return count_partition_moves(
        build_merge_log(GAME_STAT, GAME_STAT.history(spark, data_dir))
    )
