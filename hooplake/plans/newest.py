"""Incremental upserts that keep the latest row per key, regardless of arrival order.

A user-facing table has exactly one row per key. Its rows are bucketed by key, and an upsert rewrites
only the folders that contain a replaced row. A table that only a job reads is an append-only *log*:
newer rows are appended, and the job deduplicates the keys it needs on read.

If a batch has few keys, existing rows are filtered without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.functions.dates import RUN_DATE
from hooplake.operators.joins import (
    estimate_broadcast_bytes,
    lookup_join,
    prefilter_by_keys,
)
from hooplake.operators.latest import (
    PREVIOUS,
    RECENCY_COLUMNS,
    get_latest_per_key,
    filter_newer_rows,
)
from hooplake.operators.shapes import align_to_schema
from hooplake.sources.files import WorkFolder
from hooplake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    create_work_folder,
)
from hooplake.sources.warehouse import Table, Version, extract_data_folder

KEY_BUCKETS_SETTING = "spark.hooplake.keyBuckets"
DEFAULT_KEY_BUCKETS = 16


@dataclass(frozen=True)
class PendingRevision:
    """A written but unpublished log revision, with the rows it adds and the rows they supersede."""

    table: Table
    key: Sequence[str]
    version: Version
    added: DataFrame
    superseded: DataFrame

    def newest(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows as of this revision, for at least the keys matching ``keys_df`` on its columns."""
        return get_latest_per_key(
            prefilter_by_keys(self.table.read(self.version), keys_df),
            self.key,
            deal_out=True,
        )

    def publish(self) -> None:
        self.table.publish(self.version)


def prepare_log(
    arriving: DataFrame, log: Table, key: Sequence[str], folder: WorkFolder, origin: str
) -> PendingRevision:
    """Prepare a log append of incoming rows that are the latest for their key. Existing rows are not rewritten."""
    base = log.current()
    if base is None:
        version = log.prepare(
            None, add=get_latest_per_key(arriving, key, deal_out=True), origin=origin
        )
        added = log.read(version)
        return PendingRevision(log, key, version, added, added.limit(0))
    changes = materialize(
        _compute_changes(arriving, log.read(base), key, RECENCY_COLUMNS, folder), folder
    )
    added = changes.drop(PREVIOUS)
    superseded = changes.filter(F.isnotnull(PREVIOUS)).select(f"{PREVIOUS}.*")
    return PendingRevision(
        log, key, log.prepare(base, add=added, origin=origin), added, superseded
    )


def upsert_latest(
    arriving: DataFrame,
    target: Table,
    key: Sequence[str],
    order_by: Sequence[str] = RECENCY_COLUMNS,
    origin: str | None = None,
) -> None:
    """Upsert into ``target``, keeping the row with the highest ``order_by`` values for each key.

    The table also stores those columns, so the upsert is idempotent and the result does not depend
    on arrival order or batch boundaries.
    """
    with create_work_folder(target.spark) as folder:
        if target.exists():
            updates_df = _compute_changes(
                arriving, target.read(), key, order_by, folder
            ).drop(PREVIOUS)
        else:
            updates_df = get_latest_per_key(arriving, key, order_by, deal_out=True)
        upsert_rows(updates_df, target, key, origin)


def upsert_rows(
    rows: DataFrame,
    target: Table,
    key: Sequence[str],
    origin: str | None,
    partition_by: str | None = RUN_DATE,
) -> None:
    """Upsert ``rows``, which must have unique keys, into ``target``. Key matching is null-safe."""
    base, num_buckets = target.current(), int(
        target.spark.conf.get(KEY_BUCKETS_SETTING, str(DEFAULT_KEY_BUCKETS))
    )
    with create_work_folder(target.spark) as folder:
        if base:
            rows, metrics = materialize_with_metrics(
                rows, folder, bytes=estimate_broadcast_bytes(key)
            )

            def filter_by_keys(df: DataFrame, how: str) -> DataFrame:
                return lookup_join(
                    df,
                    rows.select(*key),
                    key,
                    how,
                    match_nulls=True,
                    measured_bytes=metrics["bytes"],
                )

            matched_df = filter_by_keys(
                target.read(base).select(*key, F.input_file_name().alias("_file")),
                "left_semi",
            )
            affected_folders = {
                name
                for (name,) in matched_df.select(extract_data_folder(F.col("_file")))
                .distinct()
                .collect()
            }
            rows = rows.unionByName(
                filter_by_keys(
                    target.read(replace(base, folders=sorted(affected_folders))),
                    "left_anti",
                )
            )
            base = replace(
                base,
                folders=[name for name in base.folders if name not in affected_folders],
            )
        bucket = F.pmod(F.xxhash64(*key), F.lit(num_buckets))
        target.publish(
            target.prepare(
                base, add=rows, origin=origin, partition_by=partition_by, bucket=bucket
            )
        )


def _compute_changes(
    arriving: DataFrame,
    target_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    folder: WorkFolder,
) -> DataFrame:
    """Deduplicate a batch and compare it with the existing rows using :func:`filter_newer_rows`."""
    candidates = get_latest_per_key(
        align_to_schema(arriving, target_df.schema), key, order_by, deal_out=True
    )
    candidates, metrics = materialize_with_metrics(
        candidates, folder, bytes=estimate_broadcast_bytes(key)
    )
    existing_df = prefilter_by_keys(
        target_df, candidates.select(*key), metrics["bytes"]
    )
    return filter_newer_rows(
        get_latest_per_key(existing_df, key, order_by, deal_out=True),
        candidates,
        key,
        order_by,
    )
