"""Compare sketch estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from hooplake.quality.sketches import estimate_distinct_keys, estimate_heavy_hitters
from tests.support import query_duckdb, day

DATASET_KINDS = ["medium", "awkward"]


@pytest.mark.parametrize("kind", DATASET_KINDS)
def test_distinct_keys(job_rows, folders, kind):
    stat_lines = query_duckdb(
        folders[kind], "SELECT dwh_date, personid, gameid FROM player_statistics"
    )
    stat_lines = [line for line in stat_lines if None not in line]
    estimates = job_rows("approx_distinct_keys", kind)
    assert sorted(row.dwh_date for row in estimates) == sorted(
        {line[0] for line in stat_lines}
    )
    for run_date, row_count, *estimated in estimates:
        daily_keys = [line[1:] for line in stat_lines if line[0] == run_date]
        cumulative_keys = {line[1:] for line in stat_lines if line[0] <= run_date}
        assert row_count == len(daily_keys)
        assert estimated == pytest.approx(
            [
                len(set(keys))
                for keys in (daily_keys, cumulative_keys, *zip(*cumulative_keys))
            ],
            rel=0.05,
        )


def test_duplicate_rows_do_not_change_distinct_estimates(spark):
    ids_df = spark.range(100_000).select(F.col("id").cast("string").alias("personid"))
    stats_df = ids_df.withColumns({"gameid": F.lit("1"), "dwh_date": F.lit(day(1))})
    baseline, duplicated = [
        estimate_distinct_keys(df).first()
        for df in (stats_df, stats_df.union(stats_df).repartition(5))
    ]
    assert baseline[2:] == duplicated[2:]
    assert baseline.players_so_far == pytest.approx(100_000, rel=0.05)


@pytest.mark.parametrize("kind", DATASET_KINDS)
def test_quantiles(job_rows, folders, kind):
    exact = {}
    for stat in ("minutes", "points", "assists"):
        query = f"SELECT season, list({stat} ORDER BY {stat}) FROM dated_appearance WHERE {stat} NOTNULL GROUP BY 1"
        exact |= {
            (season, stat): values
            for season, values in query_duckdb(folders[kind], query)
        }
    estimates = job_rows("approx_stat_quantiles", kind)
    assert sorted(row[:3] for row in estimates) == sorted(
        (*group, len(values)) for group, values in exact.items()
    )
    for season, stat, count, *quantiles in estimates:
        values = exact[season, stat]
        for prob, estimate in zip((0.5, 0.9, 0.99), quantiles):
            low_rank = bisect_left(values, estimate)
            high_rank = bisect_right(values, estimate)
            assert (
                low_rank < high_rank
                and low_rank <= (prob + 0.005) * count
                and high_rank >= (prob - 0.005) * count
            )


@pytest.mark.parametrize("kind", DATASET_KINDS)
@pytest.mark.parametrize("column", ["personid", "gameid", "teamid"])
def test_hot_keys(job_rows, folders, kind, column):
    exact = dict(
        query_duckdb(
            folders[kind],
            f"SELECT {column}, count(*) FROM player_statistics GROUP BY 1",
        )
    )
    total_rows = sum(exact.values())
    hot_keys = [
        row for row in job_rows("approx_hot_keys", kind) if row.column_name == column
    ]
    assert {row.key_text for row in hot_keys} >= {
        key for key, count in exact.items() if count > 0.002 * total_rows
    }
    for row in hot_keys:
        assert (
            row.total_rows == total_rows and exact[row.key_text] >= 0.001 * total_rows
        )
        assert row.row_estimate == pytest.approx(
            exact[row.key_text], abs=0.001 * total_rows
        )


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    unique_key = F.col("id").cast("string")
    key = (
        F.when(row_id % 3 == 0, "filler")
        .when(row_id % 450 == 1, "rare")
        .when(row_id % 30 != 2, unique_key)
    )
    actual = estimate_heavy_hitters(
        spark.range(450_000).select(key.alias("key")), ["key"]
    ).collect()
    expected = {"filler": 150_000, "rare": 1000, None: 15_000}
    assert {row.key_text: row.row_estimate for row in actual} == pytest.approx(
        expected, abs=450
    )
