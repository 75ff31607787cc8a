"""Joins that handle skewed join keys."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.functions.nulls import total
from hooplake.operators.shapes import quoted
from hooplake.session import can_split_skewed_joins
from hooplake.sources.scratch import materialize_with_count

BROADCAST_LIMIT_SETTING = "spark.hooplake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
# Size of a broadcast hash table entry with a few numeric values, excluding the bytes of the key itself.
ENTRY_OVERHEAD_BYTES = 56
# Target number of rows per salt bucket (lane) of a hot key.
ROWS_PER_LANE = 5_000_000


def lookup_join(
    rows: DataFrame,
    details: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    measured_bytes: int | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Join ``rows`` (many per key) to the lookup table ``details`` (one or a few per key).

    Skew is handled by the first strategy that applies:

    1. Broadcast ``details``, if ``measured_bytes`` is given and within the broadcast limit.
    2. Let AQE split the skewed partition, if the session allows it. AQE does this only for a join
       with its own shuffles, which a plain join lacks when one side was just grouped by the join
       key. Null-safe equality partitions on derived values, so it always introduces those shuffles.
    3. Salt the hot keys, at the cost of an extra pass to find them.

    Use ``in_place`` for rows that are already partitioned by the join key only when there is no skew.
    Strategy 2 then uses plain equality, which reuses that partitioning if present and shuffles otherwise.
    """
    keys = [on] if isinstance(on, str) else list(on)
    spark = rows.sparkSession
    if not match_nulls:
        details = details.filter(
            " AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys)
        )
    if measured_bytes is not None:
        if _can_broadcast(spark, measured_bytes):
            return null_safe_join(rows, F.broadcast(details), keys, how)
        details = details.hint("merge")
    if in_place and not match_nulls and can_split_skewed_joins(spark):
        return rows.join(details, keys, how)
    join = null_safe_join if can_split_skewed_joins(spark) else _salted_join
    return join(rows, details, keys, how)


def null_safe_join(
    rows: DataFrame, details: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on the shared ``keys`` columns using null-safe equality."""
    aliases = {key: f"_lookup_{position}" for position, key in enumerate(keys)}
    join_condition = F.expr(
        " AND ".join(f"{quoted(key)} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(details.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def estimate_broadcast_bytes(key: Sequence[str], where: Column | None = None) -> Column:
    """Return an aggregate that estimates the broadcast size of the keys, optionally filtered by ``where``."""
    key_strings = [F.col(quoted(name)).cast("string") for name in key]
    entry_bytes = F.octet_length(F.concat_ws("", *key_strings)) + ENTRY_OVERHEAD_BYTES
    return total(entry_bytes if where is None else F.when(where, entry_bytes))


def prefilter_by_keys(
    stored: DataFrame, keys: DataFrame, measured_bytes: int | None = None
) -> DataFrame:
    """Prefilter stored rows to those that could match ``keys``, ahead of an exact comparison.

    If the keys are small enough, a broadcast semi join drops non-matching rows before any shuffle.
    Otherwise all rows are returned. The size of the keys is estimated unless ``measured_bytes`` is given.
    """
    if measured_bytes is None:
        measured_bytes = keys.agg(estimate_broadcast_bytes(keys.columns)).first()[0]
    if not _can_broadcast(stored.sparkSession, measured_bytes):
        return stored
    return lookup_join(
        stored, keys, keys.columns, "left_semi", measured_bytes=measured_bytes
    )


def _can_broadcast(spark: SparkSession, measured_bytes: int) -> bool:
    return measured_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


@contextmanager
def pinned(
    rows: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Partition and cache materialized rows for a loop, yielding a function that inner-joins a lookup table to them.

    Each call shuffles only the lookup table. Hot keys are salted; if there are none, a lookup table that was
    just grouped by the join key needs no shuffle either. The partitions stay cached until the context exits,
    and any that are lost with an executor are recomputed from the materialized rows.
    """
    hot_keys, join_keys = _find_hot_keys(rows, keys), list(keys)
    if hot_keys is not None:
        row_hash = F.xxhash64(*rows.columns)
        rows, join_keys = _add_salt(
            rows, hot_keys, keys, lambda lanes: F.pmod(row_hash, lanes)
        ), [*keys, "_lane"]
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cached = (
        rows.repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )

    def join(details: DataFrame) -> DataFrame:
        if hot_keys is not None:
            details = _add_salt(details, hot_keys, keys, _explode_salts)
        return cached.join(details.hint("merge"), join_keys).drop("_lane")

    try:
        yield join
    finally:
        cached.unpersist()


def _salted_join(
    rows: DataFrame, details: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join after spreading each hot key's rows over salt buckets and replicating its lookup rows to every bucket."""
    hot_keys = _find_hot_keys(rows, keys)
    if hot_keys is None:
        return null_safe_join(rows, details, keys, how)
    salted = _add_salt(
        rows, hot_keys, keys, lambda lanes: F.spark_partition_id() % lanes
    )
    replicated = _add_salt(details, hot_keys, keys, _explode_salts)
    return null_safe_join(salted, replicated, [*keys, "_lane"], how).drop("_lane")


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return hot keys with their salt bucket counts (``_lanes``), or None. A trillion rows yield at most 200,000."""
    salt_counts = rows.groupBy(*map(quoted, keys)).agg(
        F.ceil(F.count("*") / ROWS_PER_LANE).alias("_lanes")
    )
    hot_keys, count = materialize_with_count(salt_counts.filter("_lanes > 1"))
    return F.broadcast(hot_keys) if count else None


def _add_salt(
    df: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    salt: Callable[[Column], Column],
) -> DataFrame:
    with_salt_counts = null_safe_join(df, hot_keys, keys, "left")
    return with_salt_counts.withColumn(
        "_lane", salt(F.coalesce("_lanes", F.lit(1)))
    ).drop("_lanes")


def _explode_salts(lanes: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), lanes - 1))
