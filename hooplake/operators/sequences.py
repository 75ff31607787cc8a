"""Skew-resistant running sums and ranks that avoid processing a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hooplake.operators.joins import lookup_join, null_safe_join
from hooplake.operators.shapes import quoted
from hooplake.sources.scratch import materialize


def with_running_sums(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    so_far: Mapping[str, Column],
    recent: Mapping[str, Column] | None = None,
    span: int = 1,
) -> DataFrame:
    """Add running sums of non-null integers per key, or over all rows if ``key`` is empty.

    ``so_far`` defines cumulative sums, and ``recent`` defines rolling sums over the last
    ``span`` rows. ``order_by`` must uniquely order the rows within a key.

    A plain window would send each key to a single task regardless of its size. Instead, rows are
    range-partitioned into evenly sized blocks, splitting a key if necessary. Each block is summed
    independently, and the one key that continues from the previous block then has its carryover added.
    """
    recent = recent or {}
    block_window = Window.partitionBy("_block", *key).orderBy(*order_by)
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rolling_window = block_window.rowsBetween(1 - span, Window.currentRow)
    # Range boundaries are sampled, so materialize to give both consumers below the same partitioning.
    blocks_df = materialize(
        df.repartitionByRange(*key, *order_by)
        .withColumn("_block", F.spark_partition_id())
        .withColumns(
            {
                "_place": F.row_number().over(block_window),
                "_near_end": F.lead("_block", span).over(block_window).isNull(),
                **{
                    name: F.sum(value).over(cumulative_window)
                    for name, value in so_far.items()
                },
                **{
                    name: F.sum(value).over(rolling_window)
                    for name, value in recent.items()
                },
                **{f"_own_{name}": value for name, value in recent.items()},
            }
        )
    )
    # Safe to broadcast: at most one row per block.
    carryover_df = F.broadcast(
        _compute_block_carryover(blocks_df, key, list(so_far), list(recent), span)
    )

    def sum_carryover(name: str) -> Column:
        if name in so_far:
            return F.col(f"_carried_{name}")
        values_in_window = F.slice(
            f"_carried_{name}", 1, F.greatest(span - F.col("_place"), F.lit(0))
        )
        return F.aggregate(
            values_in_window, F.lit(0).cast("bigint"), lambda acc, x: acc + x
        )

    return null_safe_join(blocks_df, carryover_df, ["_block", *key], "left").select(
        *map(quoted, df.columns),
        *[
            (F.col(name) + F.zeroifnull(sum_carryover(name))).alias(name)
            for name in [*so_far, *recent]
        ],
    )


def _compute_block_carryover(
    blocks_df: DataFrame,
    key: Sequence[str],
    so_far: list[str],
    recent: list[str],
    span: int,
) -> DataFrame:
    """Return the prior sums and trailing values (latest first) for each key that continues into a block."""

    def collect_trailing_values(name: str) -> Column:
        return F.sort_array(F.collect_list(F.struct("_place", f"_own_{name}")))[
            f"_own_{name}"
        ]

    block_tails_df = (
        blocks_df.filter("_near_end")
        .groupBy("_block", *key)
        .agg(
            *[F.max_by(name, "_place").alias(name) for name in so_far],
            *[collect_trailing_values(name).alias(name) for name in recent],
        )
    )
    # Each window partition holds only one row per block.
    key_window = Window.partitionBy(*key).orderBy("_block")
    cumulative_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    rolling_window = key_window.rowsBetween(-span, -1)
    carryover = {
        **{name: F.sum(name).over(cumulative_window) for name in so_far},
        **{
            name: F.reverse(F.flatten(F.collect_list(name).over(rolling_window)))
            for name in recent
        },
    }
    return block_tails_df.select(
        "_block",
        *key,
        (F.row_number().over(key_window) > 1).alias("_continues"),
        *[value.alias(f"_carried_{name}") for name, value in carryover.items()],
    ).filter("_continues")


def with_rank(df: DataFrame, group_cols: Sequence[str], score_col: str) -> DataFrame:
    """Add ``place``, the SQL ``RANK`` by descending score within each group. Null keys form a group.

    Rows are counted per score first, so the window processes only each group's distinct scores.
    This suits ratios of small counts, whose cardinality stays low as the data grows.
    """
    df = materialize(df)
    higher_scores_window = (
        Window.partitionBy(*group_cols)
        .orderBy(F.desc(score_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = (F.zeroifnull(F.sum("count").over(higher_scores_window)) + 1).cast("int")
    ranks_df = (
        df.groupBy(*group_cols, score_col)
        .count()
        .select(*group_cols, score_col, rank.alias("place"))
    )
    return lookup_join(
        df, ranks_df, [*group_cols, score_col], "inner", match_nulls=True
    )
