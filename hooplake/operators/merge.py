"""Upsert by primary key, following SQL ``MERGE`` semantics.

=========  ==========  ===============================================================
in target  staged      outcome
=========  ==========  ===============================================================
no         any number  all staged rows are inserted; a null key never matches
yes        once        each target row is updated, including its run date
yes        several     ambiguous: target rows are unchanged, staged rows quarantined
yes        no          target rows are unchanged
=========  ==========  ===============================================================

The outcome for a key depends only on its row count in the target and in each delivery. Several
deliveries can therefore be merged together, with the same result as merging them sequentially
but with a single rewrite of the table.

Planning a merge shuffles only keys, which are pre-aggregated map-side. Full rows are then joined
only to the keys that need special handling, so for a small delivery they are not shuffled at all.
Partitions without a replaced row are not read again.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.functions.dates import RUN_DATE, days_between
from hooplake.functions.nulls import total
from hooplake.operators.joins import (
    estimate_broadcast_bytes,
    lookup_join,
    prefilter_by_keys,
)
from hooplake.operators.shapes import quoted, repeat_rows
from hooplake.sources.files import WorkFolder
from hooplake.sources.scratch import materialize, observe_metrics

# Each delivery in a merge adds a count column to every shuffled key and uses one bit of an integer bitmask.
MAX_DELIVERIES = 31
QUARANTINE_FLAG = "_set_aside"


@dataclass(frozen=True)
class MergeCounts:
    """Row and key counts for a merge, computed before anything is written."""

    staged_rows: int = 0
    inserted_rows: int = 0
    replaced_rows: int = 0
    ambiguous_keys: int = 0


@dataclass(frozen=True)
class MergePlan:
    """A planned merge, ready to be written.

    The merged table is the target without its ``rewritten_dates`` partitions, plus ``rows``.
    ``ambiguous_rows`` is None if there are none. ``all_rows`` combines both in a single pass over the
    staged rows, with the :data:`QUARANTINE_FLAG` column set to true for the ambiguous ones.
    """

    counts: MergeCounts
    rewritten_dates: list[date]
    rows: DataFrame
    ambiguous_rows: DataFrame | None
    all_rows: DataFrame


def plan_merge(
    target_df: DataFrame | None,
    staged_df: DataFrame,
    key: str,
    folder: WorkFolder,
    days: Sequence[date] = (),
) -> MergePlan:
    """Plan the merge of ``staged_df`` into ``target_df``, which has the same columns or is None.

    If ``days`` lists the run dates in ``staged_df``, each is treated as a delivery, in that order. Otherwise
    all staged rows form one delivery. The plan's DataFrames are readable for as long as ``folder`` exists.
    """
    if len(days) > MAX_DELIVERIES:
        raise ValueError(f"one merge takes at most {MAX_DELIVERIES} run dates")
    delivery_index = (
        F.array_position(F.lit(list(days)), F.col(RUN_DATE)) - 1
        if len(days) > 1
        else F.lit(0)
    )
    indexed_df = staged_df.withColumn("_delivery", delivery_index.cast("int"))
    candidates_df = (
        staged_df.limit(0)
        if target_df is None
        else prefilter_by_keys(target_df, staged_df.select(quoted(key)))
    )

    replaced = F.col("_is_replaced")
    irregular = F.col("_is_irregular")
    ambiguous = F.col("_ambiguous") != 0
    resolved_df, observation = observe_metrics(
        _resolve_merge_actions(candidates_df, indexed_df, key, max(len(days), 1)),
        staged_rows=total("staged_rows"),
        inserted_rows=total("inserted_rows"),
        replaced_rows=total(F.when(replaced, F.col("_copies"))),
        ambiguous_keys=total(F.bit_count("_ambiguous")),
        most_copies=F.max("_copies"),
        spans=F.collect_set(F.when(replaced, F.concat_ws("/", "oldest", "newest"))),
        sizes=F.array(
            *[
                estimate_broadcast_bytes(["_key"], condition)
                for condition in (replaced, irregular, ambiguous)
            ]
        ),
    )
    special_keys_df = resolved_df.filter(replaced | irregular).drop(
        "staged_rows", "inserted_rows", "oldest", "newest"
    )
    actions_df = materialize(special_keys_df, folder)
    metrics = observation.get
    replaced_bytes, irregular_bytes, ambiguous_bytes = metrics.pop("sizes")
    max_copies = metrics.pop("most_copies")
    rewritten_dates = _expand_date_ranges(metrics.pop("spans"))

    def join_actions(
        df: DataFrame, how: str, condition: Column, size_bytes: int, *columns: str
    ) -> DataFrame:
        keys_df = actions_df.filter(condition).select(
            F.col("_key").alias(key), *columns
        )
        return lookup_join(df, keys_df, key, how, measured_bytes=size_bytes)

    is_quarantined = F.expr("bit_get(_ambiguous, _delivery) <=> 1")
    false_lit = F.lit(False)
    output_df = staged_df
    ambiguous_df = None
    all_df = staged_df.withColumn(QUARANTINE_FLAG, false_lit)
    if irregular_bytes:
        flagged_df = join_actions(
            indexed_df,
            "left",
            irregular,
            irregular_bytes,
            "_kept",
            "_copies",
            "_ambiguous",
        )
        output_df = _select_rows_to_write(flagged_df, false_lit, max_copies).drop(
            QUARANTINE_FLAG
        )
        all_df = _select_rows_to_write(flagged_df, is_quarantined, max_copies)
    if replaced_bytes:
        affected_df = target_df.filter(F.col(RUN_DATE).isin(rewritten_dates))
        retained_df = join_actions(affected_df, "left_anti", replaced, replaced_bytes)
        output_df = retained_df.unionByName(output_df)
        all_df = retained_df.withColumn(QUARANTINE_FLAG, false_lit).unionByName(all_df)
    if ambiguous_bytes:
        flagged_df = join_actions(
            indexed_df, "inner", ambiguous, ambiguous_bytes, "_ambiguous"
        )
        ambiguous_df = flagged_df.filter(is_quarantined).drop("_delivery", "_ambiguous")
    return MergePlan(
        MergeCounts(**metrics), rewritten_dates, output_df, ambiguous_df, all_df
    )


def _select_rows_to_write(
    flagged_df: DataFrame, is_quarantined: Column, max_copies: int
) -> DataFrame:
    """Return the staged rows to upsert, replicated as needed, plus one copy of each quarantined row."""
    selected_df = flagged_df.filter(
        F.expr("_copies IS NULL OR _delivery = _kept") | is_quarantined
    )
    copies = F.when(is_quarantined | F.isnull("_copies"), 1).otherwise(F.col("_copies"))
    counted_df = selected_df.withColumns(
        {QUARANTINE_FLAG: is_quarantined, "_copies": copies}
    ).drop("_delivery", "_kept", "_ambiguous")
    return repeat_rows(counted_df, "_copies", max_copies)


def _resolve_merge_actions(
    target_df: DataFrame, indexed_df: DataFrame, key: str, num_deliveries: int
) -> DataFrame:
    """Return one row per staged ``_key``, describing its merge action.

    ``_kept`` is the index of the delivery whose rows are written, ``_copies`` times each, and is
    null if the target rows are unchanged. ``_ambiguous`` is a bitmask of the quarantined deliveries.
    ``_is_irregular`` is true unless every staged row of the key is written exactly once.
    """
    key_col = F.col(quoted(key))
    # Null keys match nothing, not even each other, so they count as one delivery of a new key.
    delivery = F.when(key_col.isNull(), 0).otherwise(F.col("_delivery"))
    keys_df = indexed_df.select(
        key_col.alias("_key"), delivery.alias("delivery")
    ).unionByName(
        target_df.filter(key_col.isNotNull()).select(key_col.alias("_key"), RUN_DATE),
        allowMissingColumns=True,
    )
    counts_df = keys_df.groupBy("_key").agg(
        F.count_if(F.isnull("delivery")).alias("stored_rows"),
        F.count("delivery").alias("staged_rows"),
        F.min(RUN_DATE).alias("oldest"),
        F.max(RUN_DATE).alias("newest"),
        *[
            F.count_if(F.col("delivery") == index).alias(f"sent_{index}")
            for index in range(num_deliveries)
        ],
    )

    staged_counts = {index: F.col(f"sent_{index}") for index in range(num_deliveries)}
    is_new = F.col("stored_rows") == 0
    first_delivery = F.coalesce(
        *[F.when(count > 0, index) for index, count in staged_counts.items()]
    )
    staged_keys_df = counts_df.filter("staged_rows > 0").withColumns(
        {
            "inserted_rows": F.when(
                is_new, F.coalesce(*map(F.nullifzero, staged_counts.values()))
            ),
            "inserted_by": F.when(is_new, first_delivery),
            "last_single": F.coalesce(
                *[
                    F.when(count == 1, index)
                    for index, count in reversed(staged_counts.items())
                ]
            ),
        }
    )
    has_single_row_delivery = F.isnotnull("last_single")
    inserted_by = F.col("inserted_by")
    quarantine_bits = [
        ((count > 1) & ~inserted_by.eqNullSafe(index)).cast("int")
        for index, count in staged_counts.items()
    ]
    is_insert_only = F.col("staged_rows").eqNullSafe(F.col("inserted_rows"))
    is_one_to_one = (F.col("stored_rows") == 1) & (F.col("staged_rows") == 1)
    return staged_keys_df.select(
        "_key",
        F.coalesce("last_single", inserted_by).alias("_kept"),
        F.when(has_single_row_delivery, F.coalesce("inserted_rows", "stored_rows"))
        .otherwise(1)
        .alias("_copies"),
        sum(F.shiftleft(bit, index) for index, bit in enumerate(quarantine_bits)).alias(
            "_ambiguous"
        ),
        (has_single_row_delivery & ~is_new).alias("_is_replaced"),
        (~is_insert_only & ~is_one_to_one).alias("_is_irregular"),
        "staged_rows",
        "inserted_rows",
        "oldest",
        "newest",
    )


def _expand_date_ranges(date_ranges: Sequence[str]) -> list[date]:
    """Expand ``start/end`` date ranges into a sorted list of distinct dates."""
    bounds = [
        map(date.fromisoformat, date_range.split("/")) for date_range in date_ranges
    ]
    return sorted({day for start, end in bounds for day in days_between(start, end)})
