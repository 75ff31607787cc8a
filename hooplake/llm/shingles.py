"""Vectorized word shingling, with each shingle represented as a 64-bit hash."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hooplake.llm.arrays import mix64, lengths_to_offsets, concat_ranges, split_words


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text offsets.

    A shingle is ``shingle_size`` consecutive words, with ASCII letters lowercased. A shorter text yields
    a single shingle, and a text with no words yields none.
    """
    encoded_words, word_offsets = split_words(pc.ascii_lower(texts))
    vocab = encoded_words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64)[
        encoded_words.indices.to_numpy()
    ]

    word_counts = np.diff(word_offsets)
    counts = np.where(word_counts > 0, np.maximum(word_counts - shingle_size + 1, 1), 0)
    starts = concat_ranges(word_offsets[:-1], counts)
    widths = np.repeat(np.minimum(word_counts, shingle_size), counts)
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(shingle_size):
        hashes = mix64(
            hashes + word_hashes.take(starts + step, mode="clip") * (step < widths)
        )

    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return hashes[is_first], lengths_to_offsets(is_first)[offsets]


def compute_fingerprints(hashes: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return a 128-bit fingerprint for each shingle set. Identical sets have the same fingerprint."""
    digests = [
        xxhash.xxh3_128_digest(hashes[start:stop])
        for start, stop in pairwise(offsets.tolist())
    ]
    return pa.array(digests, pa.binary())
