"""Deduplication that keeps the latest row per key."""

from collections.abc import Sequence
from math import ceil
from statistics import median

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hooplake.functions.dates import RUN_DATE

# Recency is determined by run date, with ties broken by ingestion order.
RECENCY_COLUMNS = (RUN_DATE, "row_id")
PREVIOUS = "previous"
# The fixed number of hash buckets used to count rows, and the target number of rows each task then sorts.
NUM_COUNT_BUCKETS = 4096
ROWS_PER_SORT = 250_000
COUNT_FIRST_SETTING = "spark.hooplake.countKeysFirst"


def get_latest_per_key(
    rows: DataFrame,
    key: Sequence[str],
    recency: Sequence[str] = RECENCY_COLUMNS,
    *,
    deal_out: bool = False,
    count_first: bool | None = None,
) -> DataFrame:
    """Return the latest row for each key, dropping rows with a null in any key column.

    Spark applies the window group limit in every map task before the shuffle, so each task
    shuffles one row per key regardless of the number of duplicates.

    This requires each task to sort all its rows, and a split of a compressed file can expand to gigabytes. Set
    ``deal_out`` when the input may be a full table, to first rebalance it into partitions of the advisory size.
    The rebalance uses a hash of the key, which mostly co-locates duplicates but still lets Spark split a hot key.

    A second shuffle then partitions by key. With ``count_first``, only hot keys need both shuffles, at the cost
    of an eager pass over the key columns to find them. This is worthwhile for rows read directly from files.
    It defaults to the session's :data:`COUNT_FIRST_SETTING`.
    """
    newest_first = Window.partitionBy(*key).orderBy(*[F.desc(name) for name in recency])
    for name in key:
        rows = rows.filter(F.col(name).isNotNull())
    if deal_out and count_first is None:
        count_first = (
            rows.sparkSession.conf.get(COUNT_FIRST_SETTING, "false").lower() == "true"
        )
    if deal_out and count_first:
        return _get_latest_with_bucket_counts(rows, key, recency)
    if deal_out:
        rows = (
            rows.withColumn("_lot", F.hash(*key)).hint("rebalance", "_lot").drop("_lot")
        )
    return (
        rows.withColumn("_age", F.row_number().over(newest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def _get_latest_with_bucket_counts(
    rows: DataFrame, key: Sequence[str], recency: Sequence[str]
) -> DataFrame:
    """Deduplicate in a single shuffle sized by row count. Buckets that would overload a task are rebalanced instead.

    Rows are partitioned by the first key column only, so rows that are adjacent in a file, such as a game's
    box score lines, stay adjacent in the shuffle and compress better.
    """
    bucket = F.pmod(F.xxhash64(key[0]), F.lit(NUM_COUNT_BUCKETS))
    bucket_counts = dict(rows.groupBy(bucket).count().collect())
    sizes = [bucket_counts.get(bucket_id, 0) for bucket_id in range(NUM_COUNT_BUCKETS)]
    partitions = max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ceil(sum(sizes) / ROWS_PER_SORT),
    )
    # A bucket is hot if it exceeds the median bucket size by more than the average partition size.
    skew_threshold = median(sizes) + sum(sizes) / partitions
    hot_buckets = [
        bucket_id for bucket_id, size in enumerate(sizes) if size > skew_threshold
    ]
    if not hot_buckets:
        return get_latest_per_key(rows.repartition(partitions, key[0]), key, recency)
    unskewed = get_latest_per_key(
        rows.filter(~bucket.isin(hot_buckets)).repartition(partitions, key[0]),
        key,
        recency,
    )
    skewed = get_latest_per_key(
        rows.filter(bucket.isin(hot_buckets)),
        key,
        recency,
        deal_out=True,
        count_first=False,
    )
    return unskewed.unionByName(skewed)


def filter_newer_rows(
    stored: DataFrame,
    candidates: DataFrame,
    key: Sequence[str],
    recency: Sequence[str] = RECENCY_COLUMNS,
) -> DataFrame:
    """Return the candidates that are newer than the stored row for their key. Both inputs must be unique by key.

    Each result includes the stored row it supersedes as the ``previous`` struct, which is null for
    a new key. Candidates that are already stored, or are older than the stored row, are dropped.
    """
    existing = stored.select(*key, F.struct(*stored.columns).alias(PREVIOUS))
    previous = F.col(PREVIOUS)
    is_newer = F.struct(*recency) > F.struct(
        *[previous[name].alias(name) for name in recency]
    )
    return (
        candidates.join(existing, list(key), "left")
        .filter(previous.isNull() | is_newer)
        .select(*stored.columns, PREVIOUS)
    )
