"""A linear-chain conditional random field (CRF) for word-level language identification."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hooplake.llm.arrays import (
    to_code_points,
    lengths_to_offsets,
    offsets_to_row_indices,
    split_words,
)

MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4
HASH_BITS = 18
# Weight matrix layout: an all-zero padding row, then the hashed features, then the lexicon words.
NO_FEATURE = 0
FIRST_LEXICON_ROW = 1 + 2**HASH_BITS


class Words(NamedTuple):
    """Dictionary-encoded words: the distinct ``spellings``, per-word ``codes`` into them, and per-text ``offsets``."""

    spellings: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def extract_words(texts: pa.Array) -> Words:
    """Split texts on whitespace and keep the tokens that contain a letter."""
    encoded, offsets = split_words(texts)
    codes = encoded.indices.to_numpy()
    has_letter = pc.match_substring_regex(encoded.dictionary, r"\pL").to_numpy(
        zero_copy_only=False
    )[codes]
    return Words(
        encoded.dictionary, codes[has_letter], lengths_to_offsets(has_letter)[offsets]
    )


def normalize_words(spellings: pa.Array) -> pa.Array:
    """Lowercase words and strip everything except letters and combining marks."""
    return pc.replace_substring_regex(
        pc.utf8_lower(spellings.cast(pa.string())), r"[^\pL\pM]+", ""
    )


@dataclass
class LanguageCrf:
    """A CRF with per-language feature ``weights`` and label-to-label scores in ``transitions``."""

    languages: list[str]
    lexicon: pa.Array
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, languages: list[str], lexicon: pa.Array) -> "LanguageCrf":
        weights = np.zeros(
            (FIRST_LEXICON_ROW + len(lexicon), len(languages)), np.float32
        )
        return cls(
            languages, lexicon, weights, np.zeros((len(languages), len(languages)))
        )

    def posteriors(self, words: Words) -> np.ndarray:
        """Return each word's language probabilities, conditioned on its full text."""
        scores = self._scores(self._features(words.spellings))
        return forward_backward(scores[words.codes], words.offsets, self.transitions)[0]

    def gradients(
        self, words: Words, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients for the weights and transitions (observed minus expected counts)."""
        features = list(self._features(words.spellings))
        language_count = len(self.languages)
        scores = self._scores(features)[words.codes]
        expected, expected_transitions = forward_backward(
            scores, words.offsets, self.transitions
        )
        observed = np.eye(language_count)[labels]
        errors = np.zeros((len(words.spellings), language_count))
        np.add.at(errors, words.codes, observed - expected)

        rows = np.concatenate([rows for rows, _ in features])
        word_indices = np.concatenate(
            [offsets_to_row_indices(offsets) for _, offsets in features]
        )
        weight_grad = np.column_stack(
            [
                np.bincount(rows, error[word_indices], len(self.weights))
                for error in errors.T
            ]
        )
        is_same_text = np.diff(offsets_to_row_indices(words.offsets)) == 0
        return (
            weight_grad,
            observed[:-1][is_same_text].T @ observed[1:][is_same_text]
            - expected_transitions,
        )

    def _features(self, spellings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the weight row indices and per-word offsets for each feature type."""
        normalized = normalize_words(spellings)
        unit_offsets = np.arange(len(spellings) + 1)
        yield pc.add(
            pc.index_in(normalized, self.lexicon), FIRST_LEXICON_ROW
        ).fill_null(NO_FEATURE).to_numpy(), unit_offsets

        code_points, offsets = to_code_points(pc.utf8_rpad(normalized, 1))
        lengths = np.diff(offsets)
        remaining_chars = np.repeat(offsets[1:], lengths) - np.arange(len(code_points))
        ngrams = np.zeros(len(code_points), np.uint32)
        for size in range(1, max(MAX_NGRAM_LENGTH, MAX_AFFIX_LENGTH) + 1):
            ngrams = ngrams * np.uint32(1_000_003) + np.roll(code_points, 1 - size)
            if size <= MAX_NGRAM_LENGTH:
                yield _hash_features(
                    ngrams, kind=3 * size, present=remaining_chars >= size
                ), offsets
            if size <= MAX_AFFIX_LENGTH:
                prefixes = ngrams[offsets[:-1]]
                suffixes = ngrams.take(offsets[1:] - size, mode="clip")
                yield _hash_features(
                    prefixes, kind=3 * size + 1, present=lengths >= size
                ), unit_offsets
                yield _hash_features(
                    suffixes, kind=3 * size + 2, present=lengths >= size
                ), unit_offsets

    def _scores(self, features: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        return sum(
            np.add.reduceat(self.weights.take(rows, axis=0), offsets[:-1])
            for rows, offsets in features
        )


def _hash_features(ngrams: np.ndarray, kind: int, present: np.ndarray) -> np.ndarray:
    """Map n-grams to weight rows by multiplicative hashing, with a different multiplier per feature type."""
    multiplier = np.uint32(0x9E3779B1 * (2 * kind + 1) % 2**32)
    return np.where(present, 1 + (ngrams * multiplier >> 32 - HASH_BITS), NO_FEATURE)


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-position label marginals and expected transition counts for a batch of sequences.

    All sequences are processed together in a time-major layout, sorted longest first, so the
    sequences still active at each time step form a contiguous slice.
    """
    lengths = np.diff(offsets)
    sequence_ids = offsets_to_row_indices(offsets)
    time_steps = np.arange(len(sequence_ids)) - offsets[sequence_ids]
    step_offsets = lengths_to_offsets(np.bincount(time_steps))
    packed_indices = (
        step_offsets[time_steps]
        + np.argsort(np.argsort(-lengths, kind="stable"))[sequence_ids]
    )
    emissions = np.empty(scores.shape)
    emissions[packed_indices] = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions - transitions.max())
    step_pairs = [
        (slice(prev_start, prev_start + stop - start), slice(start, stop))
        for prev_start, (start, stop) in zip(
            step_offsets.tolist(), pairwise(step_offsets[1:].tolist())
        )
    ]

    forward = emissions.copy()
    backward = np.ones(scores.shape)
    row_sum_matrix = np.ones(exp_transitions.shape)
    for prev_step, next_step in step_pairs:
        alpha = (forward[prev_step] @ exp_transitions) * emissions[next_step]
        np.divide(alpha, alpha @ row_sum_matrix, out=forward[next_step])
    for prev_step, next_step in reversed(step_pairs):
        beta = (emissions[next_step] * backward[next_step]) @ exp_transitions.T
        np.divide(beta, beta @ row_sum_matrix, out=backward[prev_step])

    non_initial = np.flatnonzero(time_steps)
    source = forward[packed_indices[non_initial - 1]]
    target = (emissions * backward)[packed_indices[non_initial]]
    expected_transitions = exp_transitions * (
        (source / ((source @ exp_transitions * target) @ row_sum_matrix)).T @ target
    )
    joint = (forward * backward)[packed_indices]
    return joint / (joint @ row_sum_matrix), expected_transitions
