"""Best-fit packing: pack documents into as few training sequences as possible, splitting only oversized ones.

Pieces of equal length are interchangeable, so Spark builds a length histogram and bin completion plans the
whole corpus from it in one go. The n-th piece of each length is then assigned to the n-th slot of that length.
"""

from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.errors import Refusal
from hooplake.llm.arrays import (
    lengths_to_offsets,
    pack_bytes,
    offsets_to_row_indices,
    split_batches,
)
from hooplake.llm.bin_completion import Pattern, complete_bins
from hooplake.llm.corpus import read_corpus, select_texts, resolve_tokenizer_path
from hooplake.llm.tokens import ENCODING_SLICE_BYTES, broadcast_encoder
from hooplake.operators.sequences import with_running_sums
from hooplake.sources.scratch import materialize

SEQUENCE_TOKENS = 1024
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SEARCH_STEPS = 4_000
ORDER = ["length", "doc_id", "piece"]


def chunk_documents(
    docs: DataFrame, tokenizer: str | Path, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be partial. Each piece has its index, its ``start`` in the document, its
    ``length``, and its ``ids`` as little-endian unsigned 32-bit integers. Null or empty text yields only the end
    id. Duplicate rows and null ids are treated as ordinary documents, and other columns are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, limit=ENCODING_SLICE_BYTES):
            ids, offsets = encoder().encode(batch["text"], end_id)
            piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
            doc_idx = offsets_to_row_indices(piece_offsets)
            piece_idx = np.arange(len(doc_idx))
            ends = offsets[doc_idx + 1] - capacity * (
                piece_offsets[doc_idx + 1] - 1 - piece_idx
            )
            boundaries = np.append(0, ends)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": (piece_idx - piece_offsets[doc_idx]).astype(np.int32),
                    "start": boundaries[:-1] - offsets[doc_idx],
                    "length": np.diff(boundaries),
                    "ids": pack_bytes(ids.astype("<u4"), boundaries),
                }
            )

    return select_texts(docs).mapInArrow(
        chunk_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, search_steps: int = SEARCH_STEPS
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, replacing any columns with those names.

    Requires ``doc_id``, ``piece`` and ``length``; other columns are preserved. Sequences are numbered from 0
    and filled contiguously from offset 0. The result never has more sequences than best-fit decreasing would;
    ``search_steps`` only limits the search for a better packing. Equal lengths are assigned in id order, duplicate
    rows get a slot each, and empty input gives no rows. Raises ``Refusal`` for lengths outside 1 to ``capacity``.
    """
    row_struct = F.struct("*").alias("whole")
    row_id = F.monotonically_increasing_id().alias("row")
    indexed_df = materialize(
        pieces.drop("sequence_id", "offset").select(*ORDER, row_struct, row_id)
    )
    patterns = complete_bins(
        _build_length_histogram(indexed_df, capacity), search_steps
    )
    # Safe to broadcast: the pattern count scales with capacity and search steps, not with corpus size.
    slots = F.broadcast(pieces.sparkSession.createDataFrame(_build_slots(patterns)))

    ranked_df = with_running_sums(
        indexed_df.drop("whole"), [], [*ORDER, "row"], {"rank": F.lit(1)}
    )
    copy_idx = F.col("rank") - F.col("first_rank")
    joined_df = ranked_df.join(
        slots,
        (F.col("length") == F.col("slot_length"))
        & (copy_idx >= 0)
        & (copy_idx < F.col("copies")),
    )
    assignments_df = joined_df.select(
        "row", (F.col("first_sequence") + copy_idx).alias("sequence_id"), "offset"
    )
    return indexed_df.join(assignments_df, "row").select(
        "whole.*", "sequence_id", "offset"
    )


def _build_length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    length_bucket = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(length_bucket).count().collect():
        counts[length] = count
    if counts[0]:
        raise Refusal(f"{counts[0]} pieces have no length between 1 and {capacity}")
    return counts


def _build_slots(patterns: list[Pattern]) -> pa.Table:
    """Return one row per pattern slot. Each covers ``copies`` pieces from ``first_rank`` on, ranked by length."""
    first_sequences = accumulate((pattern.copies for pattern in patterns), initial=0)
    slots = sorted(
        (length, first_sequence, offset, pattern.copies)
        for pattern, first_sequence in zip(patterns, first_sequences)
        for length, offset in zip(
            pattern.lengths, accumulate(pattern.lengths, initial=0)
        )
    )
    lengths, first_sequences, offsets, copies = (
        np.array(slots, np.int64).reshape(-1, 4).T
    )
    columns = [
        lengths,
        first_sequences,
        offsets,
        copies,
        lengths_to_offsets(copies)[:-1] + 1,
    ]
    return pa.table(
        columns, ["slot_length", "first_sequence", "offset", "copies", "first_rank"]
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Group packed pieces into training sequences with concatenated ``ids`` and per-piece ``doc_ids`` and ``lengths``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def build_packing_plan(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = True
) -> DataFrame:
    """Return each piece's sequence assignment and token checksum, with ``ids`` as the last column if ``with_ids``."""
    pieces = chunk_documents(
        docs, resolve_tokenizer_path(TOKENIZER, tokenizer_dir), END_ID
    ).withColumn("ids_crc32", F.crc32("ids"))
    packed_df = pack(pieces if with_ids else pieces.drop("ids"))
    return (
        packed_df.select(*packed_df.drop("ids").columns, "ids")
        if with_ids
        else packed_df
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens."""
    return build_packing_plan(
        read_corpus(spark, data_dir), tokenizer_dir, with_ids=False
    )
