"""Batch tokenization with a word-level cache that avoids re-encoding repeated words."""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from hooplake.llm.arrays import (
    pack_bytes,
    pack_lists,
    slice_texts,
    unpack_bytes,
    unpack_lists,
)
from hooplake.llm.corpus import broadcast_model

ID_LISTS = pa.list_(pa.int32())
# The cache is scanned once per slice of text, so slices are larger here than elsewhere.
ENCODING_SLICE_BYTES = 6 * 1024 * 1024
CACHE_BYTES = 48 * 1024 * 1024
UNCACHED_WORD_BATCH_BYTES = 16 * 1024

ASCII_WHITE_SPACE = b"\t\n\v\f\r "
# UTF-8 lead bytes of all whitespace and ASCII control characters.
WHITE_SPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
# Pre-tokenizer pattern for vocabularies with an end-of-word suffix. It never matches whitespace.
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# WORD_END_PATTERN yields exactly one pre-token per LATIN_WORD, and always splits between a letter and SENTENCE_MARKS.
LATIN_WORD = r"^[\t\n\v\f\r ]?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
SENTENCE_MARKS = b".,;:!?"
IS_ASCII_LETTER = np.array([bytes([value]).isalpha() for value in range(256)])


class WordCache:
    """Encodes texts word by word, using an LRU cache of each word's token ids.

    ``find_word_starts`` returns a mask of the bytes before which a text can be split without changing its token ids.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        find_word_starts: Callable[[np.ndarray], np.ndarray],
        batch_bytes: int = UNCACHED_WORD_BATCH_BYTES,
        limit_bytes: int = CACHE_BYTES,
    ):
        self._encode_words = encode_words
        self._word_starts = find_word_starts
        self._batch_bytes = batch_bytes
        self._limit_bytes = limit_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], ID_LISTS)
        self._last_used = np.zeros(0, np.int32)
        self._calls = 0

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = unpack_bytes(texts)
        is_boundary = np.append(self._word_starts(data), True)
        # Lookahead into the next text must not create a boundary at the last byte of a text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pack_bytes(data, boundaries).dictionary_encode()
        ids = self._ids_of(words.dictionary.cast(pa.string())).take(words.indices)
        return pack_lists(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        self._calls += 1
        if self._words.nbytes + self._ids.nbytes > self._limit_bytes:
            retained_idx = np.sort(
                np.argsort(-self._last_used, kind="stable")[: len(self._words) * 2 // 3]
            )
            self._words, self._ids = self._words.take(retained_idx), self._ids.take(
                retained_idx
            )
            self._last_used = self._last_used[retained_idx]

        # This argument order builds the hash table from the batch's words rather than the whole cache.
        batch_idx = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(batch_idx >= 0)
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[batch_idx[cache_hits]] = cache_hits
        new_words = distinct_words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))

        new_ids = [
            self._encode_words(new_words[chunk])
            for chunk in slice_texts(new_words, self._batch_bytes)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *new_ids])
        self._last_used = np.pad(self._last_used, (0, len(new_words)))
        self._last_used[cache_idx] = self._calls
        return self._ids.take(cache_idx)


class Encoder:
    """Produces the same ids as running the ``tokenizers`` library on each full text, without adding special tokens.

    Tokenizers known never to merge across whitespace are cached per word in a :class:`WordCache`.
    All others are cached per text. Truncation and padding settings in the tokenizer file are ignored.
    """

    def __init__(self, tokenizer_json: bytes):
        # Spark allocates one core per task, but the library would start a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        added_lead_bytes = bytes(
            token["content"].encode()[0] for token in config["added_tokens"]
        )
        self._is_space = np.isin(
            np.arange(256), list(ASCII_WHITE_SPACE)
        ) & _splits_at_white_space(config)
        self._is_plain = ~np.isin(
            np.arange(256), list(WHITE_SPACE_LEAD_BYTES + added_lead_bytes)
        )
        self._ends_word = _find_word_end_ids(config)
        added_bytes = "".join(
            token["content"] for token in config["added_tokens"]
        ).encode()
        self._marks = (
            set(SENTENCE_MARKS) - set(added_bytes)
            if self._ends_word is not None
            else set()
        )
        self._cache = WordCache(self._encode_words, self._word_starts)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets, appending ``end_id`` to each text if given."""
        ids, offsets = unpack_lists(self._cache.encode(texts))
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Mark the last whitespace byte before each word as its start, unless an added token could begin there."""
        starts = self._is_space[data]
        starts[:-1] &= self._is_plain[data[1:]]
        # Split off trailing punctuation so that the last word of a sentence can hit the cache.
        for punctuation in self._marks:
            prev_idx = np.flatnonzero(data[1:] == punctuation)
            starts[prev_idx + 1] = IS_ASCII_LETTER[data[prev_idx]]
        return starts

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, joining those separable by end-of-word ids to avoid the library's high per-text overhead."""
        if self._ends_word is None:
            return self._encode_each(words)
        is_latin = pc.match_substring_regex(words, LATIN_WORD).to_numpy(
            zero_copy_only=False
        )
        latin_words = pack_lists(words.filter(is_latin), np.array([0, is_latin.sum()]))
        ids = self._encode_each(pc.binary_join(latin_words, " ")).values
        latin_ids = pack_lists(
            ids, np.append(0, np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1)
        )
        encoded = pa.concat_arrays(
            [latin_ids, self._encode_each(words.filter(~is_latin))]
        )
        return encoded.take(np.argsort(np.argsort(~is_latin, kind="stable")))

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            words.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], ID_LISTS)


def _splits_at_white_space(config: dict) -> bool:
    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        return config[stage].get(sequence_key, [config[stage]]) if config[stage] else []

    def consumes_whitespace(token: dict) -> bool:
        return (
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
        )

    if any(map(consumes_whitespace, config["added_tokens"])):
        return False
    normalizers = get_steps("normalizer", "normalizers")
    match get_steps("pre_tokenizer", "pretokenizers"):
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            return not normalizers
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": pattern,
            },
            {"type": "ByteLevel"},
        ]:
            collapse_whitespace = {
                "type": "Replace",
                "pattern": {"Regex": r"\s+"},
                "content": " ",
            }
            safe_normalizers = [
                {"type": "NFC"},
                {"type": "Lowercase"},
                collapse_whitespace,
            ]
            return pattern == {"Regex": WORD_END_PATTERN} and all(
                step in safe_normalizers for step in normalizers
            )
    return False


def _find_word_end_ids(config: dict) -> np.ndarray | None:
    """Return a mask of end-of-word ids, or None unless every :data:`WORD_END_PATTERN` pre-token ends with one."""
    model = config["model"]
    suffix = model.get("end_of_word_suffix")
    if (
        suffix != "</w>"
        or model.get("continuing_subword_prefix")
        or model.get("ignore_merges")
    ):
        return None
    match config["pre_tokenizer"]:
        case {
            "pretokenizers": [
                {"type": "Split"},
                {"add_prefix_space": False, "use_regex": False},
            ]
        }:
            covers_all_bytes = all(
                byte + suffix in model["vocab"] for byte in ByteLevel.alphabet()
            )
            adds_words = any(
                token["content"].isalpha() or token["single_word"]
                for token in config["added_tokens"]
            )
            if _splits_at_white_space(config) and covers_all_bytes and not adds_words:
                word_end_ids = [
                    token_id
                    for token, token_id in model["vocab"].items()
                    if token.endswith(suffix)
                ]
                return np.isin(
                    np.arange(max(model["vocab"].values()) + 1), word_end_ids
                )
    return None


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str | Path
) -> Callable[[], Encoder]:
    """Broadcast a ``tokenizers`` JSON file and return a function that tasks call to get its :class:`Encoder`."""
    return broadcast_model(spark, tokenizer_path, Encoder)


def get_vocabulary_size(tokenizer_path: str | Path) -> int:
    """Return the highest token id in a ``tokenizers`` JSON file plus one."""
    return max(Tokenizer.from_file(str(tokenizer_path)).get_vocab().values()) + 1
