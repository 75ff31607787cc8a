"""Approximate metrics from fixed-size sketches, for monitoring tables too large to count exactly each day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hooplake.functions.dates import RUN_DATE
from hooplake.functions.keys import wide_key
from hooplake.plans.current import CurrentSnapshot, dated_appearances
from hooplake.sources.history import read_table

# Sketches are pre-aggregated into this many buckets, so that no reducer receives one from every map task.
SKETCH_MERGE_BUCKETS = 256
# 2^14 hashes per sketch give a standard error of 0.8%, and an exact count below that cardinality.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# With this many counters, the frequency error is less than 0.03% of the row count.
FREQUENCY_COUNTERS = 10_000
HEAVY_HITTER_THRESHOLD = 0.0015


def _lane() -> Column:
    return (F.spark_partition_id() % SKETCH_MERGE_BUCKETS).alias("lane")


def estimate_distinct_keys(player_statistics: DataFrame) -> DataFrame:
    """Return each run date's row count, distinct lines, and cumulative distinct lines, players and games.

    Theta sketches keep the smallest hashes, so the estimates are unaffected by duplicates or row order.
    """
    keys = {
        "lines": ("personid", "gameid"),
        "players": ("personid",),
        "games": ("gameid",),
    }
    bits = DISTINCT_SKETCH_BITS
    daily_sketches = (
        player_statistics.dropna(subset=["personid", "gameid"])
        .select(
            RUN_DATE,
            _lane(),
            *[wide_key(*columns).alias(name) for name, columns in keys.items()],
        )
        .groupBy(RUN_DATE, "lane")
        .agg(
            F.count("*").alias("rows"),
            *[F.theta_sketch_agg(name, bits).alias(name) for name in keys],
        )
        .groupBy(RUN_DATE)
        .agg(
            F.sum("rows").alias("row_count"),
            *[F.theta_union_agg(name, bits).alias(name) for name in keys],
        )
    )
    # An unpartitioned window is safe here: there is only one row per run date.
    cumulative = {
        name: F.theta_union_agg(name, bits).over(Window.orderBy(RUN_DATE))
        for name in keys
    }
    return daily_sketches.select(
        RUN_DATE,
        "row_count",
        F.theta_sketch_estimate("lines").alias("lines_on_date"),
        *[
            F.theta_sketch_estimate(sketch).alias(f"{name}_so_far")
            for name, sketch in cumulative.items()
        ],
    )


def estimate_quantiles(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of minutes, points and assists over each season's appearances."""
    stats = ["minutes", "points", "assists"]
    unpivoted = dated_appearances(lines, games).unpivot(
        "season", stats, "stat", "value"
    )
    quantiles = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        unpivoted.filter(F.col("value").isNotNull())
        .groupBy("season", "stat")
        .agg(
            F.count("*").alias("value_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def estimate_heavy_hitters(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's values, including null, whose estimated row share exceeds :data:`HEAVY_HITTER_THRESHOLD`."""
    top_k = int(1 / HEAVY_HITTER_THRESHOLD) + 1
    counters = F.lit(FREQUENCY_COUNTERS)
    bucket_sketches = (
        df.select(_lane(), *columns)
        .groupBy("lane")
        .agg(
            F.count("*").alias("rows"),
            *[
                F.call_function("approx_top_k_accumulate", F.col(name), counters).alias(
                    name
                )
                for name in columns
            ],
        )
    )
    merged_sketch = F.call_function("approx_top_k_combine", F.col("sketch"), counters)
    frequent_items = F.inline(
        F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
    )
    return (
        bucket_sketches.unpivot("rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.sum("rows").alias("total_rows"), merged_sketch.alias("sketch"))
        .select(
            "column_name",
            frequent_items.alias("key_text", "row_estimate"),
            "total_rows",
        )
        .filter(F.col("row_estimate") > HEAVY_HITTER_THRESHOLD * F.col("total_rows"))
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per run date how many distinct lines, players and games have been delivered.

    The table is scanned once and only sketches are shuffled, so this can run after every load.
    """
    return estimate_distinct_keys(read_table(spark, data_dir, "player_statistics"))


def approx_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of minutes, points and assists per season.

    Each estimate is an observed value with a relative rank error of at most 0.1%.
    """
    snapshot = CurrentSnapshot(spark, data_dir)
    return estimate_quantiles(snapshot.lines, snapshot.games)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids, such as placeholders, that account for a disproportionate share of the box-score rows.

    These keys cause join skew. Every id with over 0.2% of the rows is listed, and none with
    under 0.1%.
    """
    lines = read_table(spark, data_dir, "player_statistics")
    return estimate_heavy_hitters(lines, ["personid", "gameid", "teamid"])
