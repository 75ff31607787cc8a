"""Primary key audits for duplicates, hash collisions and stale keys."""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hooplake.functions.dates import RUN_DATE
from hooplake.functions.keys import natural_key, surrogate_key
from hooplake.operators.joins import lookup_join
from hooplake.operators.shapes import union_all
from hooplake.plans.entities import ENTITIES, Entity
from hooplake.session import run_concurrently
from hooplake.sources.scratch import materialize

# Keys and dates compress so well that a partition sized by bytes would hold many millions of rows.
KEY_OCCURRENCES_PER_TASK = 500_000


def repeated_keys(entity: Entity, raw: DataFrame) -> DataFrame:
    """Return keys staged more than once on a run date, with the ``first_date`` each key appeared.

    Duplicates are detected from the key columns alone, so only rows with those keys are parsed and compared.
    """
    staged_df = entity.stage(raw)
    duplicate_keys_df = (
        staged_df.groupBy(entity.key, RUN_DATE)
        .count()
        .filter("count > 1")
        .select(entity.key)
    )
    candidates_df = lookup_join(
        entity.project(raw), materialize(duplicate_keys_df), entity.key, "left_semi"
    )
    copy_count = F.lit(1) if entity.distinct else F.count("*")
    variants_df = candidates_df.groupBy(*staged_df.columns).agg(
        copy_count.alias("copies")
    )
    daily_counts_df = variants_df.groupBy(
        RUN_DATE, F.col(entity.key).alias("key_value")
    ).agg(F.sum("copies").alias("staged_rows"), F.count("*").alias("distinct_rows"))
    first_date = F.min(RUN_DATE).over(Window.partitionBy("key_value"))
    return daily_counts_df.withColumn("first_date", first_date).filter(
        "staged_rows > 1"
    )


def colliding_keys(entity: Entity, raw: DataFrame) -> DataFrame:
    """Return natural keys whose hashes collide, with their raw row counts."""
    key_counts_df = raw.groupBy(natural_key(*entity.ids).alias("natural_key")).agg(
        F.count("*").alias("row_count")
    )
    return (
        key_counts_df.withColumn("key_value", surrogate_key("natural_key"))
        .withColumn("sharing_keys", F.count("*").over(Window.partitionBy("key_value")))
        .filter("sharing_keys > 1")
        .select("natural_key", "key_value", "sharing_keys", "row_count")
    )


def stale_keys(
    entity: Entity, raw: DataFrame, per_task: int = KEY_OCCURRENCES_PER_TASK
) -> DataFrame:
    """Return keys seen on an earlier run date but missing from the latest one.

    Each task aggregates about ``per_task`` rows. To avoid skew, rows are deduplicated per input split before
    being shuffled by key alone, so a hot key stays as widely distributed as it was in the input.
    """
    row_count, latest_date = raw.agg(F.count("*"), F.max(RUN_DATE)).first()
    num_partitions = max(1, math.ceil(row_count / per_task))
    key_dates_df = (
        raw.select(
            surrogate_key(*entity.ids).alias("key_value"),
            RUN_DATE,
            F.spark_partition_id().alias("split"),
        )
        .repartition(num_partitions, "key_value", "split")
        .distinct()
        .drop("split")
        .repartition(num_partitions, "key_value")
    )
    key_stats_df = key_dates_df.groupBy("key_value").agg(
        F.min(RUN_DATE).alias("first_seen"),
        F.max(RUN_DATE).alias("last_seen"),
        F.count_distinct(RUN_DATE).alias("dates_seen"),
    )
    return key_stats_df.withColumn(
        "days_stale", F.datediff(F.lit(latest_date).cast("date"), "last_seen")
    ).filter("days_stale > 0")


def _audit_all_entities(
    audit: Callable[[Entity, DataFrame], DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    def audit_entity(entity: Entity) -> DataFrame:
        return audit(entity, entity.history(spark, data_dir)).select(
            F.lit(entity.name).alias("entity"), "*"
        )

    return union_all(
        run_concurrently(spark, [partial(audit_entity, entity) for entity in ENTITIES])
    )


def merge_ambiguous_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that would fail a strict merge: already in production and duplicated in staging.

    Returns one row per entity, run date and key. A ``distinct_rows`` of 1 means harmless exact duplicates;
    a higher value means conflicting rows.
    """
    return _audit_all_entities(repeated_keys, spark, data_dir).filter(
        F.col(RUN_DATE) > F.col("first_date")
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys duplicated in production because their first load contained duplicates.

    Inserts keep duplicates and later merges update each copy, so joins on these keys fan out
    permanently.
    """
    return (
        _audit_all_entities(repeated_keys, spark, data_dir)
        .filter(F.col(RUN_DATE) == F.col("first_date"))
        .select(
            "entity",
            "key_value",
            "first_date",
            F.col("staged_rows").alias("stored_rows"),
            "distinct_rows",
        )
    )


def surrogate_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct natural keys that share a 32-bit surrogate key and overwrite each other.

    Returns one row per entity and natural key, treating null as one key. ``sharing_keys`` is the number of
    natural keys with that hash.
    """
    return _audit_all_entities(colliding_keys, spark, data_dir)


def prod_stale_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys still in production but missing from the latest export.

    Merges never delete, so rows removed at the source remain. ``days_stale`` counts from the last export
    that contained the key.
    """
    return _audit_all_entities(stale_keys, spark, data_dir)
