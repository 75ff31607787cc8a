"""Compare the generic operators with plain Spark equivalents on skewed data (one key has at least a third of rows)."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hooplake.operators import joins, latest
from hooplake.operators.groups import group_without_partial_aggregation
from hooplake.operators.joins import lookup_join, pinned
from hooplake.operators.latest import get_latest_per_key
from hooplake.operators.neighbors import nearest_neighbors
from hooplake.operators.sequences import with_running_sums, with_rank
from hooplake.operators.shapes import create_literal_df, repeat_rows
from hooplake.session import can_split_skewed_joins
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    session_with,
    task_figures,
)


def make_skewed_df(spark, count: int):
    """Build a DataFrame of ``id``, ``key`` and ``value``. Key 0 has half of the rows, and some keys are null."""
    key = F.when(F.col("id") % 2 == 0, 0).when(
        F.col("id") % 23 > 0, F.pmod(F.hash("id"), F.lit(count // 10))
    )
    return spark.range(count, numPartitions=8).select(
        "id", key.alias("key"), (F.hash("id") % 9).alias("value")
    )


def max_partition_rows(df) -> int:
    return (
        df.withColumn("task", F.spark_partition_id())
        .toPandas()["task"]
        .value_counts()
        .max()
    )


@pytest.fixture(params=["adaptive", "salted"])
def joining(request, spark, at_scale, monkeypatch):
    """Return a session for each skew strategy (AQE or salting) used when a lookup join cannot broadcast."""
    if request.param == "adaptive":
        return at_scale
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 20)
    settings = {
        "adaptive.enabled": "false",
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "32",
    }
    return session_with(
        spark, {f"spark.sql.{name}": value for name, value in settings.items()}
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(joining, how):
    df = make_skewed_df(joining, 300)
    lookup_df = df.where("value > 3").groupBy("key").count()
    joined_df = lookup_join(df, lookup_df, "key", how)
    assert_same_rows(
        joined_df, df.join(lookup_df, "key", how).select(*joined_df.columns)
    )


def test_lookup_join_splits_hot_key_unlike_plain_join(joining):
    df = make_skewed_df(joining, 40_000).withColumn(
        "padding", F.md5(F.col("id").cast("string"))
    )
    lookup_df = df.groupBy("key").count()
    assert max_partition_rows(df.join(lookup_df, "key", "left")) >= 20_000
    assert max_partition_rows(lookup_join(df, lookup_df, "key")) < 6_000


def test_pinned_join_does_not_reshuffle_cached_side(at_scale, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 50)
    df = make_skewed_df(at_scale, 4_000)
    lookup_df = at_scale.range(30).selectExpr("int(id) AS key", "-id AS detail")
    with pinned(df, ["key"]) as join:
        joined_df = join(lookup_df)
        assert_same_rows(joined_df, df.join(lookup_df, "key"))
        assert max_partition_rows(joined_df) < 1_000
        plan_above_cache = get_physical_plan(joined_df).partition("InMemoryTableScan")[
            0
        ]
        assert (
            "SortMergeJoin" in plan_above_cache and "Exchange" not in plan_above_cache
        )


def test_pinned_join_shuffles_aggregated_lookup_once_without_hot_keys(at_scale):
    df = make_skewed_df(at_scale, 400)
    lookup_df = (
        at_scale.range(300).selectExpr("int(id % 30) AS key").groupBy("key").count()
    )
    with pinned(df, ["key"]) as join:
        joined_df = join(lookup_df)
        lookup_plan = get_physical_plan(joined_df).rpartition("REPARTITION_BY_NUM")[2]
        assert lookup_plan.count("Exchange") == 1
        assert_same_rows(joined_df, df.join(lookup_df, "key"))


@pytest.mark.parametrize(
    "settings, splits",
    [
        ({}, True),
        ({"spark.sql.adaptive.skewJoin.enabled": "False"}, False),
        ({"spark.sql.shuffle.partitions": "5000"}, False),
        (
            {
                "spark.sql.shuffle.partitions": "5000",
                "spark.shuffle.accurateBlockSkewedFactor": "5",
            },
            True,
        ),
    ],
)
def test_relies_on_aqe_only_when_it_can_detect_skew(spark, settings, splits):
    def get_conf(name: str, *default):
        return {"spark.shuffle.accurateBlockSkewedFactor": "-1", **settings}.get(
            name, spark.conf.get(name, *default)
        )

    assert can_split_skewed_joins(Mock(**{"conf.get": get_conf})) == splits


def test_latest_per_key_applies_group_limit_before_and_after_shuffle(spark):
    latest_df = get_latest_per_key(make_skewed_df(spark, 300), ["key"], ["id"])
    after_shuffle, before_shuffle = get_physical_plan(latest_df).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle and "WindowGroupLimit" in after_shuffle
    assert_same_rows(
        latest_df.select("key", "id"),
        make_skewed_df(spark, 300).dropna().groupBy("key").agg(F.max("id")),
    )


def test_redistributing_rows_preserves_latest_per_key_and_splits_hot_key(at_scale):
    df = make_skewed_df(at_scale, 40_000).withColumn(
        "padding", F.md5(F.col("id").cast("string"))
    )
    with task_figures(at_scale) as metrics:
        latest_rows = get_latest_per_key(df, ["key"], ["id"], deal_out=True).collect()
    assert_same_rows(latest_rows, get_latest_per_key(df, ["key"], ["id"]))
    assert metrics["most_rows_fetched"] < 6_000


@pytest.mark.parametrize("count", [12_000, 36_000])
def test_count_first_shuffles_once_into_bounded_partitions(spark, monkeypatch, count):
    monkeypatch.setattr(latest, "ROWS_PER_SORT", 1_000)
    df = spark.range(count, numPartitions=4).selectExpr(
        "id", "id DIV 10 AS key", "id % 2 AS side"
    )
    latest_df = get_latest_per_key(
        df, ["key", "side"], ["id"], deal_out=True, count_first=True
    )
    with task_figures(spark) as metrics:
        assert_same_rows(
            latest_df, [(n, n // 10, n % 2) for n in range(count) if n % 10 >= 8]
        )
    assert metrics["shuffled_rows"] == count
    assert metrics["most_rows_fetched"] < 1_500
    assert "Sort" not in get_physical_plan(latest_df).partition("Exchange")[2]


@pytest.mark.parametrize("key", [["key"], ["key", "value"], ["key", "id"]], ids=str)
def test_count_first_preserves_latest_per_key_and_splits_hot_key(at_scale, key):
    df = make_skewed_df(at_scale, 40_000).withColumn(
        "padding", F.md5(F.col("id").cast("string"))
    )
    with task_figures(at_scale) as metrics:
        latest_rows = get_latest_per_key(
            df, key, ["id"], deal_out=True, count_first=True
        ).collect()
    assert_same_rows(latest_rows, get_latest_per_key(df, key, ["id"]))
    assert metrics["most_rows_fetched"] < 6_000


@pytest.mark.parametrize("kept", ["true", "false", "key IS NULL"])
def test_count_first_matches_default_for_null_empty_and_duplicate_keys(spark, kept):
    keys = [
        (None, "a"),
        ("a", None),
        ("", ""),
        ("", ""),
        ("1", "a"),
        (" 1", "a"),
        ("1", "a"),
        ("1", "b"),
    ]
    edge_cases = [(row_id, *key) for row_id, key in enumerate(keys)] + [
        (None, "1", "b"),
        (None, "2", "b"),
    ]
    df = create_literal_df(
        spark, edge_cases * 2, "id int, key string, side string"
    ).where(kept)
    latest_df = get_latest_per_key(
        df, ["key", "side"], ["id"], deal_out=True, count_first=True
    )
    assert_same_rows(latest_df, get_latest_per_key(df, ["key", "side"], ["id"]))


def test_skipping_partial_aggregation_matches_group_by_and_splits_hot_key(at_scale):
    df = make_skewed_df(at_scale, 40_000).withColumn(
        "padding", F.md5(F.col("id").cast("string"))
    )
    aggregates = [F.count("*"), F.sum("value"), F.max("padding")]
    with task_figures(at_scale) as metrics:
        actual = group_without_partial_aggregation(df, "key").agg(*aggregates).collect()
    assert_same_rows(actual, df.groupBy("key").agg(*aggregates))
    assert metrics["most_rows_fetched"] < 6_000


def test_skipping_partial_aggregation_keeps_each_group_in_one_task(spark):
    df = spark.range(8_000, numPartitions=8).selectExpr(
        "id % 1000 AS key", "id % 2 AS side"
    )
    counts_df = group_without_partial_aggregation(df, "key", "side").count()
    with task_figures(spark) as metrics:
        assert_same_rows(counts_df, [(key, key % 2, 8) for key in range(1_000)])
    assert metrics["shuffled_rows"] == 8_000 + 1_000


@pytest.mark.parametrize("key", [["key"], []], ids=["per key", "overall"])
@pytest.mark.parametrize(
    "count", [30, 600], ids=["blocks shorter than the span", "long blocks"]
)
def test_running_sums_match_plain_window(at_scale, key, count):
    df = make_skewed_df(at_scale, count)
    value = F.col("value")
    window = Window.partitionBy(*key).orderBy("id")
    expected = df.select(
        "*", F.sum(value).over(window), F.sum(value).over(window.rowsBetween(-9, 0))
    )
    assert_same_rows(
        with_running_sums(
            df, key, ["id"], {"so_far": value}, {"recent": value}, span=10
        ),
        expected,
    )


def test_running_sums_split_hot_key(at_scale):
    assert (
        max_partition_rows(
            with_running_sums(
                make_skewed_df(at_scale, 4000), ["key"], ["id"], {"number": F.lit(1)}
            )
        )
        < 1500
    )


def test_with_rank_matches_window_rank(at_scale):
    df = make_skewed_df(at_scale, 300)
    expected = df.withColumn(
        "place", F.rank().over(Window.partitionBy("key").orderBy(F.desc("value")))
    )
    assert_same_rows(with_rank(df, ["key"], "value"), expected)


def test_repeat_rows_spreads_large_repeat_counts_across_tasks(at_scale):
    repeat_counts = [("once", 1), ("few", 10), ("many", 1005)]
    repeated_df = repeat_rows(
        create_literal_df(at_scale, repeat_counts, "name string, copies bigint"),
        "copies",
        1005,
        per_task=10,
    )
    assert_same_rows(repeated_df.groupBy("name").count(), repeat_counts)
    assert max_partition_rows(repeated_df) < 500


@pytest.mark.parametrize("count, cell_size", [(600, 20), (40, 3), (4, 100)])
def test_nearest_neighbors_match_brute_force(spark, count, cell_size):
    vectors = np.random.default_rng(count).normal(size=(count, 3)) * [1, 1e-3, 2]
    vectors[: count // 3] = vectors[0]
    vectors[-1] = 1000
    points_df = spark.createDataFrame(
        list(zip(map(str, range(count)), vectors.tolist())), ["id", "vector"]
    )
    actual = nearest_neighbors(points_df, 3, 5, cell_size).collect()

    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    expected = [
        (str(n), rank, dist)
        for n in range(count)
        for rank, dist in enumerate(np.sort(distances[n])[1:6], 1)
    ]
    assert_same_rows([(row.id, row.rank, row.distance) for row in actual], expected)
    assert all(
        row.distance == pytest.approx(distances[int(row.id), int(row.neighbor)])
        for row in actual
    )
    assert len(
        {(row.id, row.neighbor) for row in actual if row.id != row.neighbor}
    ) == len(actual)
