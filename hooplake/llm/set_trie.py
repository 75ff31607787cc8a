"""A trie of ordered sets for Jaccard similarity search."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np

from hooplake.llm.arrays import lengths_to_offsets, offsets_to_row_indices

# Edges are traversed in strides that start at this length and double. The pruning bound is checked after each.
INITIAL_STRIDE = 64


class SetTrie:
    """A compressed trie that stores sets as paths of ascending ranks, with each shared prefix as a single edge.

    A path may omit elements that are unique to its set, so the full set sizes are passed separately.
    Paths are sorted lexicographically, so a subtree is a contiguous range that branches at the
    minimum common prefix length of adjacent paths in that range.
    """

    def __init__(self, paths: Sequence[np.ndarray], sizes: np.ndarray):
        self._order = sorted(
            range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes()
        )
        self._paths, self._sizes = [paths[i] for i in self._order], sizes[self._order]
        self._lengths = np.array([len(path) for path in self._paths])
        self._forks = np.array(
            [_common_prefix_length(*neighbors) for neighbors in pairwise(self._paths)],
            int,
        )

    def similar(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (set index, probe indices, intersection sizes) for each stored set with probes that meet ``threshold``.

        All probes traverse the trie together. Their overlaps with an edge are counted once for all sets below
        it, and a probe is pruned from a subtree as soon as its remaining elements cannot reach the threshold.
        """
        offsets = lengths_to_offsets([len(probe) for probe in probes])
        ranks = np.concatenate(probes)
        probe_ids = offsets_to_row_indices(offsets)
        n_ranks = max(int(ranks.max()), *[int(path[-1]) for path in self._paths]) + 1
        membership = np.zeros((n_ranks, len(probes)), bool)
        membership[ranks, probe_ids] = True
        keys = probe_ids * n_ranks + ranks

        stack = [
            (
                0,
                len(self._paths),
                0,
                np.arange(len(probes)),
                np.zeros(len(probes), np.int64),
            )
        ]
        while stack:
            low, high, depth, active, overlaps = stack.pop()
            path, branch_depths = self._paths[low], self._forks[low : high - 1]
            edge_end = branch_depths.min() if len(branch_depths) else len(path)
            max_length = self._lengths[low:high].max()
            min_size = self._sizes[low:high].min()
            while len(active):
                stride = path[depth : min(edge_end, 2 * depth + INITIAL_STRIDE)]
                overlaps, depth = overlaps + membership[stride].take(
                    active, axis=1
                ).sum(axis=0), depth + len(stride)
                cursors = np.searchsorted(
                    keys, active * n_ranks + (path[depth - 1] + 1 if depth else 0)
                )
                max_overlap = overlaps + np.minimum(
                    offsets[active + 1] - cursors, max_length - depth
                )
                can_match = (
                    max_overlap * threshold.denominator
                    >= threshold.numerator * (sizes[active] + min_size - max_overlap)
                )
                active, overlaps = active[can_match], overlaps[can_match]
                if depth == edge_end:
                    break
            if len(active) and len(branch_depths):
                boundaries = [
                    low,
                    *(low + 1 + np.flatnonzero(branch_depths == edge_end)).tolist(),
                    high,
                ]
                stack += [
                    (start, end, depth, active, overlaps)
                    for start, end in pairwise(boundaries)
                ]
            elif len(active):
                yield self._order[low], active, overlaps


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())
