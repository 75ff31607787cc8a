"""Test bin completion against brute force, and packed sequences against their input documents."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from hooplake.errors import Refusal
from hooplake.llm.bin_completion import (
    pack_best_fit,
    bins_used,
    complete_bins,
    compute_bin_lower_bound,
)
from hooplake.llm.corpus import resolve_tokenizer_path
from hooplake.llm.packing import (
    TOKENIZER,
    assemble_sequences,
    chunk_documents,
    pack,
    packed_documents,
    build_packing_plan,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    read_document_texts,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    @cache
    def min_bins_and_load(packed: frozenset) -> tuple[int, int]:
        prev_states = [
            (*min_bins_and_load(packed - {last}), lengths[last]) for last in packed
        ]
        candidates = [
            (bins, load + size) if load + size <= capacity else (bins + 1, size)
            for bins, load, size in prev_states
        ]
        return min(candidates, default=(0, capacity))

    return min_bins_and_load(frozenset(range(len(lengths))))[0]


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def extract_pieces(rows: list[tuple]) -> list[tuple]:
    chunks = []
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(TOKENIZER, [text for _, text in rows])
    ):
        ids = np.array([*ids, 2], "<u4")
        for chunk_index, end in enumerate(sorted(range(len(ids), 0, -1024))):
            start = max(end - 1024, 0)
            chunks.append(
                (doc_id, chunk_index, start, end - start, zlib.crc32(ids[start:end]))
            )
    return chunks


def assert_contiguous(packed_rows: list, capacity: int) -> None:
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= len(
        reference_best_fit([row.length for row in packed_rows], capacity)
    )
    for rows in sequences.values():
        *starts, end = accumulate([row.length for row in rows], initial=0)
        assert [row.offset for row in rows] == starts and end <= capacity


def test_bin_completion_is_optimal_when_search_finishes():
    rng, num_improved = random.Random(5), 0
    for _ in range(400):
        capacity = rng.choice([9, 20, 100])
        lengths = [
            rng.randint(capacity // rng.choice([5, 9]), capacity * 3 // 5)
            for _ in range(rng.randint(1, 10))
        ]
        counts = np.bincount(lengths, minlength=capacity + 1)
        patterns = complete_bins(counts, steps=100_000)
        assert Counter(
            length for pattern, num_bins in patterns for length in pattern * num_bins
        ) == Counter(lengths)
        assert all(sum(pattern) <= capacity for pattern, _ in patterns)
        assert (
            compute_bin_lower_bound(counts)
            <= bins_used(patterns)
            == optimal_bin_count(lengths, capacity)
        )
        num_improved += bins_used(patterns) < bins_used(pack_best_fit(counts))
    assert num_improved


def test_histogram_best_fit_matches_per_item_reference():
    lengths = random.Random(6).choices(range(1, 41), k=900)
    patterns = pack_best_fit(np.bincount(lengths, minlength=51))
    assert sorted(
        sum(pattern) for pattern, num_bins in patterns for _ in range(num_bins)
    ) == reference_best_fit(lengths, 50)


def test_packs_billions_of_items_within_small_step_budget():
    counts = (
        np.bincount([51] * 6 + [27] * 6 + [26] * 6 + [23] * 12, minlength=101) * 10**9
    )
    assert (
        bins_used(pack_best_fit(counts)),
        bins_used(complete_bins(counts, steps=10)),
    ) == (11 * 10**9, 9 * 10**9)


def test_chunks_and_packs_stored_documents(spark, folders):
    packed_rows = packed_documents(spark, folders["small"]).collect()
    assert_same_rows(
        [row[:5] for row in packed_rows],
        extract_pieces(list(read_document_texts(folders["small"]).items())),
    )
    assert_contiguous(packed_rows, 1024)


@pytest.mark.parametrize(
    "rows",
    [[*EDGE_CASE_ROWS, (90, " a" * 1023), (91, " a" * 1024)], []],
    ids=["odd", "empty"],
)
def test_packs_edge_case_documents_without_token_loss(spark, rows):
    packed_rows = build_packing_plan(documents(spark, rows)).collect()
    assert_same_rows([row[:5] for row in packed_rows], extract_pieces(rows))
    assert all(zlib.crc32(row.ids) == row.ids_crc32 for row in packed_rows)
    assert_contiguous(packed_rows, 1024)


def test_ranks_skewed_chunk_lengths_across_partitions(at_scale):
    length = F.when(F.col("id") % 3 > 0, 4).otherwise(F.col("id") % 10 + 1)
    chunks = at_scale.range(900).select(
        F.col("id").alias("doc_id"), F.lit(0).alias("piece"), length.alias("length")
    )
    packed_rows = pack(with_clashing_columns(chunks), capacity=10).collect()
    assert sorted((row.doc_id, row.rank) for row in packed_rows) == [
        (doc_id, "extra") for doc_id in range(900)
    ]
    assert_contiguous(packed_rows, 10)
    with pytest.raises(Refusal, match="between 1 and 9"):
        pack(chunks, capacity=9)


def test_sequences_concatenate_chunk_token_ids(spark):
    texts = {1: "one two three", 2: "four", 3: "five six seven eight nine"}
    chunks = chunk_documents(
        documents(spark, texts.items()),
        resolve_tokenizer_path(TOKENIZER),
        end_id=0,
        capacity=6,
    )
    sequences = assemble_sequences(pack(chunks, capacity=6)).collect()
    assert sorted(sorted(row.doc_ids) for row in sequences) == [[1, 2], [3]]
    for row in sequences:
        expected_chunks = [
            [*ids, 0]
            for ids in reference_token_ids(TOKENIZER, map(texts.get, row.doc_ids))
        ]
        assert (np.frombuffer(row.ids, "<u4").tolist(), row.lengths) == (
            sum(expected_chunks, []),
            list(map(len, expected_chunks)),
        )
