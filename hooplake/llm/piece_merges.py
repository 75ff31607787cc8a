"""Compatibility checks that determine which pieces can be adjacent in a BPE model's output."""

from collections.abc import Sequence

import numpy as np

from hooplake.llm.arrays import mix64, lengths_to_offsets, concat_ranges

# Sentinel used before the first piece and for the bytes of out-of-vocabulary characters.
NO_PIECE = -1
PAIR_CACHE_SIZE = 2**21


class MergeRules:
    """BPE merge rules for a vocabulary indexed by piece id. Pieces that merges cannot produce are empty strings."""

    def __init__(self, vocab: Sequence[str], scores: np.ndarray):
        token_to_id = {token: piece_id for piece_id, token in enumerate(vocab) if token}
        self._scores = scores
        self._piece_count = len(vocab)
        self._characters = np.array(
            [token_to_id[character] for character in "".join(vocab)]
        )
        # Append a zero-length entry so that NO_PIECE (-1) can be used as an index.
        self._lengths = np.array([*map(len, vocab), 0])
        self._starts = lengths_to_offsets(self._lengths)[:-1]
        merges = sorted(
            (
                token_to_id[token[:split]] * len(vocab) + token_to_id[token[split:]],
                piece_id,
            )
            for token, piece_id in token_to_id.items()
            for split in range(1, len(token))
            if token[:split] in token_to_id and token[split:] in token_to_id
        )
        self._mergeable, self._merged = np.array(
            [*merges, (len(vocab) ** 2, NO_PIECE)]
        ).T.copy()
        self._known_pairs = np.full(PAIR_CACHE_SIZE, -1)
        self._known_answers = np.zeros(PAIR_CACHE_SIZE, bool)

    def compatible(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Check whether each pair's concatenated text encodes to the same two pieces. Results are cached."""
        pair_keys = (left_ids + 1) * self._piece_count + right_ids
        slots = mix64(pair_keys.view(np.uint64)).view(np.int64) % PAIR_CACHE_SIZE
        results = self._known_answers[slots]
        is_miss = self._known_pairs[slots] != pair_keys
        if is_miss.any():
            new_keys, first_indices, inverse = np.unique(
                pair_keys[is_miss], return_index=True, return_inverse=True
            )
            computed = self._stay_apart(
                left_ids[is_miss][first_indices], right_ids[is_miss][first_indices]
            )
            (
                self._known_pairs[slots[is_miss][first_indices]],
                self._known_answers[slots[is_miss][first_indices]],
            ) = (new_keys, computed)
            results[is_miss] = computed[inverse]
        return results

    def _stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Run BPE on each pair's characters (highest score first, leftmost on ties) and check that it yields the pair."""
        pieces = np.column_stack([left_ids, right_ids]).ravel()
        symbols = self._characters[
            concat_ranges(self._starts[pieces], self._lengths[pieces])
        ]
        pair_ids = np.repeat(np.arange(len(pieces)) // 2, self._lengths[pieces])
        while True:
            bigram_keys = symbols[:-1] * self._piece_count + symbols[1:]
            rule_ids = np.searchsorted(self._mergeable, bigram_keys)
            candidates = np.flatnonzero(
                (self._mergeable[rule_ids] == bigram_keys)
                & (pair_ids[:-1] == pair_ids[1:])
            )
            if not len(candidates):
                counts = np.bincount(pair_ids)
                return (counts == 1 + (left_ids != NO_PIECE)) & (
                    symbols[np.cumsum(counts) - 1] == right_ids
                )
            candidates = candidates[
                np.lexsort(
                    (
                        -self._scores[self._merged[rule_ids[candidates]]],
                        pair_ids[candidates],
                    )
                )
            ]
            merge_positions = candidates[np.diff(pair_ids[candidates], prepend=-1) > 0]
            symbols[merge_positions] = self._merged[rule_ids[merge_positions]]
            symbols = np.delete(symbols, merge_positions + 1)
            pair_ids = np.delete(pair_ids, merge_positions + 1)
