"""Batched SentencePiece segmentation over a lattice built from a suffix array.

The words are concatenated and their suffixes sorted. The occurrences of a piece form a contiguous range of the
suffix array, found by binary search, and each occurrence is a lattice edge. The lattice splits into short runs
at positions that no edge spans. Edges are sorted by their position in a run, and all runs are relaxed together.

A unigram model keeps the best-scoring edge into each position. A BPE model has no such score: its result
is the unique path on which every adjacent pair, encoded in isolation, yields the same two pieces (Berglund and
van der Merwe, 2023). For BPE, the edge that is compatible with the preceding edge is therefore kept.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from sentencepiece import sentencepiece_model_pb2 as schema

from hooplake.llm.arrays import (
    lengths_to_offsets,
    pack_bytes,
    pack_lists,
    concat_ranges,
    unpack_bytes,
)
from hooplake.llm.piece_merges import NO_PIECE, MergeRules
from hooplake.llm.tokens import WordCache

SPACE_MARK = "▁"
# Neither byte occurs in UTF-8. The first separates words, and the second sorts after every other byte.
SEPARATOR, HIGHEST_BYTE = 0xFE, b"\xff"
INDEXED_BYTES = 256 * 1024


def find_unsupported_features(serialized: bytes) -> list[str]:
    """List the features of a serialized model that :class:`PieceModel` does not support."""
    model = schema.ModelProto.FromString(serialized)
    types = schema.ModelProto.SentencePiece
    normalizer = model.normalizer_spec
    trainer = model.trainer_spec
    vocab = {piece.piece for piece in model.pieces if piece.type == types.NORMAL}
    features = {
        "word or character models": trainer.model_type
        not in (trainer.BPE, trainer.UNIGRAM),
        "normalisation": normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces,
        "unescaped or trailing spaces": trainer.treat_whitespace_as_suffix
        or not normalizer.escape_whitespaces,
        "no byte fallback": not trainer.byte_fallback,
        "user-defined or unused pieces": {piece.type for piece in model.pieces}
        & {types.USER_DEFINED, types.UNUSED},
        "characters that are no piece": not vocab.issuperset(
            "".join([SPACE_MARK, *vocab])
        ),
    }
    return [feature for feature, is_used in features.items() if is_used]


class PieceModel:
    """A BPE or unigram tokenizer with byte fallback, loaded from a serialized SentencePiece model."""

    def __init__(self, serialized: bytes):
        model = schema.ModelProto.FromString(serialized)
        types = schema.ModelProto.SentencePiece
        self._prefix = " " if model.normalizer_spec.add_dummy_prefix else ""
        self._unknown = model.trainer_spec.unk_id
        self._scores = np.array([piece.score for piece in model.pieces])
        vocab = [
            piece.piece.replace(SPACE_MARK, " ") * (piece.type == types.NORMAL)
            for piece in model.pieces
        ]
        is_bpe = model.trainer_spec.model_type == model.trainer_spec.BPE
        self._merges = MergeRules(vocab, self._scores) if is_bpe else None

        surfaces = [token.encode() for token in vocab]
        self._sizes = np.array([len(surface) for surface in surfaces])
        self._piece_ids = np.array(
            sorted(np.flatnonzero(self._sizes), key=surfaces.__getitem__)
        )
        self._lowest = np.array(
            [surfaces[piece] for piece in self._piece_ids], f"S{self._sizes.max() + 1}"
        )
        self._highest = np.array(
            [surfaces[piece] + HIGHEST_BYTE for piece in self._piece_ids]
        )
        self._byte_ids = np.zeros(256, np.int32)
        for piece_id, piece in enumerate(model.pieces):
            if piece.type == types.BYTE:
                surfaces[piece_id] = bytes.fromhex(piece.piece[3:5])
                self._byte_ids[surfaces[piece_id][0]] = piece_id
        surfaces[self._unknown] = model.trainer_spec.unk_surface.encode()
        self._surfaces = pa.array(surfaces, pa.binary())
        self._has_prefix = np.array(
            [token[:1] == self._prefix != "" for token in vocab]
        )

        self._spans_words = any(" " in token.lstrip(" ") for token in vocab)
        self._cache = WordCache(
            self._segment, self._word_starts, batch_bytes=INDEXED_BYTES
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        unescaped = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        prefixes = pc.if_else(pc.equal(unescaped, ""), "", self._prefix)
        return self._cache.encode(pc.binary_join_element_wise(prefixes, unescaped, ""))

    def decode(self, id_lists: pa.Array) -> pa.BinaryArray:
        """Decode each list of ids to UTF-8 bytes. Null and out-of-range ids decode as the unknown piece."""
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        data, piece_offsets = unpack_bytes(self._surfaces.take(ids))
        offsets = piece_offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        starts = offsets[:-1][np.diff(offsets) > 0]
        prefix_positions = starts[
            self._has_prefix[ids[np.searchsorted(piece_offsets, starts, "right") - 1]]
        ]
        return pack_bytes(
            np.delete(data, prefix_positions),
            offsets - np.searchsorted(prefix_positions, offsets),
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_space = data == ord(" ")
        return is_space & ~np.roll(is_space, 1) & (not self._spans_words)

    def _segment(self, words: pa.Array) -> pa.ListArray:
        data, offsets = unpack_bytes(words)
        text = np.insert(data, offsets[1:], SEPARATOR)
        starts, pieces = self._edges(text)
        opened, closed = [
            np.bincount(starts + step, minlength=len(text) + 1)
            for step in (1, self._sizes[pieces])
        ]
        is_boundary = np.cumsum(opened - closed) == 0
        last_pieces = self._relax(starts, pieces, is_boundary)

        sizes = np.append(self._sizes, 1)
        ends = np.flatnonzero(is_boundary)[1:]
        while len(ends):
            is_boundary[ends] = True
            ends = ends - sizes[last_pieces[ends]]
            ends = ends[~is_boundary[ends]]
        pieces, last_bytes = last_pieces[is_boundary][1:], text[is_boundary[1:]]
        ids = np.where(pieces == NO_PIECE, self._byte_ids[last_bytes], pieces)
        is_token = last_bytes != SEPARATOR
        return pack_lists(
            ids[is_token].astype(np.int32), np.append(0, np.cumsum(is_token)[~is_token])
        )

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and piece id of every piece occurrence in ``text``."""
        # A match cannot exceed the longest piece, so suffixes only need to be compared up to that length.
        depth = self._lowest.itemsize
        suffixes = (
            sliding_window_view(np.pad(text, (0, depth)), depth)[:-1]
            .copy()
            .view(self._lowest.dtype)
            .ravel()
        )
        suffix_array = np.argsort(suffixes)
        sorted_suffixes = suffixes[suffix_array]
        range_starts = np.searchsorted(sorted_suffixes, self._lowest)
        counts = np.searchsorted(sorted_suffixes, self._highest) - range_starts
        return suffix_array[concat_ranges(range_starts, counts)], np.repeat(
            self._piece_ids, counts
        )

    def _relax(
        self, starts: np.ndarray, pieces: np.ndarray, is_run_start: np.ndarray
    ) -> np.ndarray:
        """Return backpointers: for each position, the last piece in the segmentation of its run up to that point."""
        run_starts = np.maximum.accumulate(np.arange(len(is_run_start)) * is_run_start)
        sizes = self._sizes[pieces]
        relative_ends = starts + sizes - run_starts[starts]
        # Sort the longest edge into each position last so that it wins ties.
        order = np.argsort(relative_ends * self._lowest.itemsize + sizes)
        starts, pieces = starts[order], pieces[order]
        ends = starts + self._sizes[pieces]
        is_continuation = ~is_run_start[starts]

        last_pieces = np.full(len(is_run_start), NO_PIECE)
        best_scores = np.full(len(is_run_start), -np.inf)
        for low, high in pairwise(np.cumsum(np.bincount(relative_ends)).tolist()):
            start, end, piece, has_previous = (
                column[low:high] for column in (starts, ends, pieces, is_continuation)
            )
            if self._merges:
                is_selected = self._merges.compatible(
                    np.where(has_previous, last_pieces[start], NO_PIECE), piece
                )
            else:
                scores = (
                    np.where(has_previous, best_scores[start], 0) + self._scores[piece]
                )
                np.maximum.at(best_scores, end, scores)
                is_selected = scores == best_scores[end]
            last_pieces[end[is_selected]] = piece[is_selected]
        return last_pieces
