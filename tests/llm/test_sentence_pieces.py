"""Test encoding and decoding against the SentencePiece library."""

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from hooplake.errors import InvalidDefinitionError
from hooplake.llm.corpus import resolve_tokenizer_path
from hooplake.llm.piece_lattice import PieceModel
from hooplake.llm.sentence_pieces import MODEL, decode, document_pieces, encode
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    read_document_texts,
    with_clashing_columns,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(resolve_tokenizer_path(MODEL)))


def build_model_variant(kind: str) -> bytes:
    """Return the serialized model, either unchanged or patched into the requested variant."""
    model = ModelProto.FromString(resolve_tokenizer_path(MODEL).read_bytes())
    rng = random.Random(1)
    if kind == "unigram":
        model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
        # Integer scores sum without rounding error, and the wide range makes ties unlikely.
        for piece in model.pieces:
            piece.score = -rng.randrange(50_000, 150_000)
    elif kind == "no prefix":
        model.normalizer_spec.add_dummy_prefix = False
    elif kind == "pieces across words":
        model.pieces.add(piece="▁of▁the", score=-50.0)
    elif kind == "normalising":
        model.normalizer_spec.remove_extra_whitespaces = True
    return model.SerializeToString()


@pytest.mark.parametrize(
    "kind", ["as it is", "unigram", "no prefix", "pieces across words"]
)
def test_encode_and_decode_match_sentencepiece_on_random_texts(kind):
    serialized = build_model_variant(kind)
    rng = random.Random(2)
    reference = SentencePieceProcessor(model_proto=serialized)
    model = PieceModel(serialized)
    edge_cases = [
        "▁",
        " of the",
        "\n",
        "\x00",
        "𠀋",
        "<s>",
        *["   ", "aaaaa", "===="] * (kind != "unigram"),
    ]
    fragments = [*reference.id_to_piece(list(range(300, 32_000, 3))), *edge_cases * 300]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(3_000)]
    encoded = model.encode(pa.array(texts))
    expected = reference.encode(texts)
    if kind == "unigram":
        assert list(map(sorted, encoded.to_pylist())) == list(map(sorted, expected))
    else:
        assert encoded.to_pylist() == expected
    assert model.decode(encoded).cast(pa.string()).to_pylist() == reference.decode(
        expected
    )


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [(1, None)], []], ids=["odd", "only null", "empty"]
)
def test_edge_case_documents_round_trip(spark, library, rows):
    encoded = encode(documents(spark, rows), resolve_tokenizer_path(MODEL))
    assert_same_rows(
        encoded, [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    )
    decoded = decode(with_clashing_columns(encoded), resolve_tokenizer_path(MODEL))
    assert_same_rows(decoded, [(doc_id, text or "") for doc_id, text in rows])


def test_decode_handles_special_and_invalid_token_ids(spark, library):
    word_id, space_id, lead_byte_id = library.piece_to_id(["▁word", "<0x20>", "<0xC3>"])
    in_vocab_sequences = [
        [1, word_id, 2, word_id],
        [space_id, word_id],
        [lead_byte_id, word_id],
        [0, word_id],
        [1, 2],
    ]
    rows = list(enumerate([*in_vocab_sequences, None, [word_id, None, -1, 2**40]]))
    expected = [
        *library.decode(in_vocab_sequences),
        "",
        library.decode([word_id, 0, 0, 0]),
    ]
    actual = decode(
        spark.createDataFrame(rows, "doc_id long, ids array<long>").coalesce(1),
        resolve_tokenizer_path(MODEL),
    )
    assert_same_rows(actual, enumerate(expected))


def test_rejects_model_with_normalisation(spark, tmp_path):
    (model_file := tmp_path / "other.model").write_bytes(
        build_model_variant("normalising")
    )
    with pytest.raises(InvalidDefinitionError, match="normalisation"):
        encode(documents(spark, []), model_file)


def test_document_pieces_matches_sentencepiece(spark, folders, library):
    encoded = {
        doc_id: library.encode(text)
        for doc_id, text in read_document_texts(folders["small"]).items()
    }
    expected = [(doc_id, len(ids), ids, True) for doc_id, ids in encoded.items()]
    assert_same_rows(document_pieces(spark, folders["small"]), expected)
