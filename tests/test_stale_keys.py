"""Tests for detecting stale keys that no longer appear in the source exports. All data is synthetic."""

from pyspark.sql import functions as F

from hooplake.audits.keys import stale_keys
from hooplake.plans.entities import GAME
from tests.support import assert_same_rows, day, task_figures


def test_rows_per_task_are_bounded_when_one_key_has_half_the_rows(spark):
    row_id = F.col("id")
    raw_df = spark.range(8_000, numPartitions=40).select(
        F.when(row_id % 2 == 0, row_id % 1_000).cast("string").alias("gameid"),
        F.when(row_id < 100, day(5))
        .when(row_id < 4_000, day(1))
        .otherwise(day(2))
        .alias("dwh_date"),
    )
    with task_figures(spark) as metrics:
        actual = stale_keys(GAME, raw_df, per_task=500).collect()
    expected_keys = (
        spark.range(100, 1_000, 2).select(F.hash(row_id.cast("string"))).collect()
    )
    assert_same_rows(actual, [(key, day(1), day(2), 2, 3) for (key,) in expected_keys])
    assert metrics["most_rows_fetched"] < 2_000
