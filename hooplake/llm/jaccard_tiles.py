"""Per-tile logic for the Jaccard similarity join. Each set is indexed in a trie, used as a probe, or both."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from hooplake.llm.arrays import unpack_lists
from hooplake.llm.set_trie import SetTrie


def _find_matches(
    tile: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Run :meth:`SetTrie.similar` on a tile, identifying sets by their row index."""
    shingles, offsets = unpack_lists(tile["shingles"].combine_chunks())
    frequencies, _ = unpack_lists(tile["frequencies"].combine_chunks())
    _, first_indices, inverse = np.unique(
        shingles, return_index=True, return_inverse=True
    )
    ranks = np.argsort(np.argsort(frequencies[first_indices], kind="stable"))
    paths = np.split(ranks[inverse], offsets[1:-1])
    sizes = tile["n_shingles"].to_numpy()
    stored_rows = np.flatnonzero(tile["is_stored"])
    probe_rows = np.flatnonzero(tile["is_probe"])
    if len(stored_rows) and len(probe_rows):
        trie = SetTrie([paths[row] for row in stored_rows], sizes[stored_rows])
        for set_idx, matches, overlaps in trie.similar(
            [paths[row] for row in probe_rows], sizes[probe_rows], threshold
        ):
            yield stored_rows[set_idx], probe_rows[matches], overlaps


def linked_roots(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each matched document with the ``root`` of its connected component, instead of emitting all pairs."""
    doc_ids = tile["doc_id"].to_numpy()
    roots = doc_ids.copy()
    for row, matches, _ in _find_matches(tile, threshold):
        for root in set(roots[matches].tolist()) - {roots[row]}:
            roots[roots == root] = roots[row]
    is_linked = np.isin(roots, roots[roots != doc_ids])
    return pa.table({"doc_id": doc_ids[is_linked], "root": roots[is_linked]})


def linked_pairs(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the tile's matching (stored, probe) document pairs where the probe has the higher id."""
    doc_ids = tile["doc_id"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    similarities = np.zeros((len(tile), len(tile)))
    for row, matches, overlaps in _find_matches(tile, threshold):
        similarities[row, matches] = overlaps / (sizes[row] + sizes[matches] - overlaps)
    left, right = np.nonzero(similarities * (doc_ids[:, None] < doc_ids))
    return pa.table(
        {
            "doc_id": doc_ids[left],
            "other_id": doc_ids[right],
            "similarity": similarities[left, right],
        }
    )
