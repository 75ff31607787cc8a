"""Test that per-word encoding produces the same token IDs as encoding the full text."""

import json
import random
from itertools import pairwise, product
from unittest.mock import Mock

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hooplake.errors import Refusal
from hooplake.llm.corpus import resolve_tokenizer_path
from hooplake.llm.tokens import ID_LISTS, Encoder, WordCache
from tests.llm.support import EDGE_CASE_TEXTS, reference_token_ids

FRAGMENTS = [
    *"    \n\n\t\r\vab'sté1.İΣß\u0301\u00a0\u2003\u3000\u0085\u1680\x1c\x00中😀<"
]
FRAGMENTS += ["the", "<|endoftext|>", "</w>"]


def generate_random_texts(count: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(20))) for _ in range(count)]


def encode_to_lists(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    encoder = Encoder(resolve_tokenizer_path(name).read_bytes())
    for texts in (EDGE_CASE_TEXTS[1:], generate_random_texts(20_000), [], [""]):
        assert encode_to_lists(encoder, texts) == reference_token_ids(name, texts)


def test_encodes_full_text_when_tokens_can_span_words():
    config = json.loads(resolve_tokenizer_path("byte_bpe_50k.json").read_text())
    config["pre_tokenizer"] |= {"add_prefix_space": True, "use_regex": False}
    reference = Tokenizer.from_str(json.dumps(config))
    texts = generate_random_texts(500)
    assert encode_to_lists(Encoder(json.dumps(config).encode()), texts) == [
        reference.encode(text).ids for text in texts
    ]


def test_full_cache_evicts_old_words_and_retains_recently_used():
    cache_misses = []

    def encode_as_lengths(words: pa.Array) -> pa.ListArray:
        cache_misses.extend(words.to_pylist())
        return pa.array([[len(word)] for word in words.to_pylist()], ID_LISTS)

    cache = WordCache(encode_as_lengths, lambda data: data == ord(" "), limit_bytes=200)
    for number in [*range(100, 160), 100]:
        assert cache.encode(pa.array([f"often {number}", ""])).to_pylist() == [
            [5, 4],
            [],
        ]
    assert (cache_misses.count("often"), cache_misses.count(" 100")) == (1, 2)


def test_resolve_tokenizer_path_requires_tokenizer_dir(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(Refusal, match="TOKENIZER_DIR"):
        resolve_tokenizer_path("any.json")


def test_uncached_words_are_batched_and_encoded_once_regardless_of_trailing_punctuation(
    monkeypatch,
):
    words = ["".join(letters) for letters in product("abéRS", repeat=4)]
    texts = [
        " " + f"x{punctuation} ".join(words) + "x"
        for punctuation in ("", ".", ",", "?!")
    ]
    encoder = Encoder(resolve_tokenizer_path("word_bpe_49k.json").read_bytes())
    monkeypatch.setattr(
        encoder, "_tokenizer", tokenizer_spy := Mock(wraps=encoder._tokenizer)
    )
    assert encode_to_lists(encoder, texts) == reference_token_ids(
        "word_bpe_49k.json", texts
    )
    tokenizer_inputs = [
        text
        for call in tokenizer_spy.encode_batch_fast.call_args_list
        for text in call.args[0]
    ]
    assert len(tokenizer_inputs) < 10 and "".join(tokenizer_inputs).count("x") == len(
        words
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_punctuation_and_latin_letters_match_reference_in_any_context(name):
    rng = random.Random(2)
    fragments = [*FRAGMENTS, *".,;:!?" * 2, *"AZaz×÷ÿÀ", "'ll", "'RE"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    texts += [
        f"{letter} a{letter}. {letter}z,{letter}" for letter in map(chr, range(0x250))
    ]
    assert encode_to_lists(
        Encoder(resolve_tokenizer_path(name).read_bytes()), texts
    ) == reference_token_ids(name, texts)
