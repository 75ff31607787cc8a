"""Count the shingles unique to each document, shuffling only a few bytes per shingle.

Shingles are deduplicated per batch before the shuffle, so one common to all documents does not become a hot key.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.llm.arrays import (
    pack_bytes,
    pack_lists,
    offsets_to_row_indices,
    split_batches,
    unpack_bytes,
)
from hooplake.llm.shingles import build_shingle_sets

# Target size of each hash bucket, and the minimum bucket count needed for parallelism.
SHINGLES_PER_BUCKET = 4_000_000
MIN_BUCKETS = 32


def count_unshared_shingles(
    docs: DataFrame, shingle_size: int, sample_rate: float, total_shingles: int
) -> DataFrame:
    """Return, per ``doc_id``, the count ``unshared`` of shingles guaranteed to occur in no other row.

    The count is a lower bound. Only the fraction ``sample_rate`` of the hash range is sampled, the same range for
    every text, and hashes are truncated, so collisions can only reduce a count.
    """
    num_buckets = max(
        MIN_BUCKETS, math.ceil(total_shingles * sample_rate / SHINGLES_PER_BUCKET)
    )

    def bucket_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield _bucket_shingles(
                batch["doc_id"].to_numpy(),
                *build_shingle_sets(batch["text"], shingle_size),
                sample_rate,
                num_buckets,
            )

    bucketed = docs.mapInArrow(
        bucket_partition, "lot long, keys binary, holders array<long>, runs array<int>"
    )
    counts = bucketed.groupBy("lot").applyInArrow(
        _count_unshared_in_bucket, "doc_id long, unshared long"
    )
    return counts.groupBy("doc_id").agg(F.sum("unshared").alias("unshared"))


def _bucket_shingles(
    doc_ids: np.ndarray,
    hashes: np.ndarray,
    offsets: np.ndarray,
    sample_rate: float,
    num_buckets: int,
) -> pa.RecordBatch:
    """Group a batch's distinct sampled shingles into one row per hash bucket (``lot``).

    Document ids are run-length encoded in ``holders`` and ``runs``. A null id marks shingles in multiple documents.
    """
    is_sampled = (hashes >> 32) < sample_rate * 2**32
    doc_idx = offsets_to_row_indices(offsets)[is_sampled]
    hashes = hashes[is_sampled]
    hashes, first_idx, doc_frequencies = np.unique(
        hashes, return_index=True, return_counts=True
    )
    shared_sentinel = len(doc_ids)
    owner_idx = np.where(doc_frequencies > 1, shared_sentinel, doc_idx[first_idx])
    sort_keys = ((hashes >> 32) % num_buckets).astype(np.int64) * (
        shared_sentinel + 1
    ) + owner_idx
    order = np.argsort(sort_keys)
    sort_keys, run_starts, run_lengths = np.unique(
        sort_keys[order], return_index=True, return_counts=True
    )
    run_buckets, run_owners = np.divmod(sort_keys, shared_sentinel + 1)
    bucket_ids, first_runs = np.unique(run_buckets, return_index=True)
    run_offsets = np.append(first_runs, len(run_lengths))
    return pa.record_batch(
        {
            "lot": bucket_ids,
            "keys": pack_bytes(
                hashes[order].astype("<u4"),
                np.append(run_starts[first_runs], len(hashes)),
            ),
            "holders": pack_lists(
                pa.array(
                    np.append(doc_ids, 0)[run_owners],
                    mask=run_owners == shared_sentinel,
                ),
                run_offsets,
            ),
            "runs": pack_lists(run_lengths.astype(np.int32), run_offsets),
        }
    )


def _count_unshared_in_bucket(lot: pa.Table) -> pa.Table:
    keys = unpack_bytes(lot["keys"].combine_chunks())[0].view("<u4")
    doc_ids = pc.list_flatten(lot["holders"])
    run_lengths = pc.list_flatten(lot["runs"]).to_numpy()
    # Pack the key into the high 32 bits and its run index into the low 32 bits, so a single sort is enough.
    entries = np.sort(
        keys.astype(np.uint64) << 32
        | np.repeat(np.arange(len(run_lengths), dtype=np.uint32), run_lengths)
    )
    is_boundary = np.ones(len(entries) + 1, bool)
    is_boundary[1:-1] = (entries[1:] ^ entries[:-1]) >= 2**32
    unshared_counts = np.bincount(
        entries[is_boundary[:-1] & is_boundary[1:]].astype(np.uint32),
        minlength=len(run_lengths),
    )
    counts = (
        pa.table({"doc_id": doc_ids, "alone": unshared_counts})
        .drop_null()
        .group_by("doc_id", use_threads=False)
    )
    return counts.aggregate([("alone", "sum")]).rename_columns(
        {"alone_sum": "unshared"}
    )
