"""Test that token IDs round-trip losslessly through token files."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from hooplake.errors import Refusal
from hooplake.llm import stream_vbyte
from hooplake.llm.corpus import resolve_tokenizer_path
from hooplake.llm.token_files import (
    TOKENIZER,
    pack_block,
    read_tokens,
    stored_token_ids,
    unpack_block,
    write_tokens,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    read_document_texts,
)
from tests.support import assert_same_rows


def expected_rows(rows: list[tuple], end_id: int) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    encoded = [
        np.array([*ids, end_id], "<u4")
        for ids in reference_token_ids(TOKENIZER, [text for _, text in rows])
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    return [
        (doc_id, offset, len(ids), ids.tobytes())
        for (doc_id, _), offset, ids in zip(rows, offsets, encoded)
    ]


def test_encoding_matches_stream_vbyte_format():
    control, data = stream_vbyte.encode(
        np.array([0xFF, 0x100, 0x030201, 0xFFFFFFFF, 7])
    )
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tobytes() == bytes.fromhex("ff 0001 010203 ffffffff 07 00 00 00")


@pytest.mark.parametrize("count", [0, 1, 3, 4, 10_001])
def test_values_of_all_byte_widths_round_trip(count):
    rng = np.random.default_rng(count)
    values = rng.integers(2**32, size=count) >> rng.integers(33, size=count)
    assert np.array_equal(
        stream_vbyte.decode(*stream_vbyte.encode(values), count), values
    )


def test_detects_corrupt_block():
    block = pack_block(pa.array([4]), np.array([2]), np.array([1, 300]))
    with pytest.raises(ValueError, match="damaged"):
        unpack_block(block[:-3] + b"\x09" + block[-2:])


@pytest.mark.parametrize(
    "rows, end_id",
    [(EDGE_CASE_ROWS, 1), (EDGE_CASE_ROWS, 70_000), ([], 1)],
    ids=["odd", "wide ids", "empty"],
)
def test_documents_round_trip_in_doc_id_order(spark, tmp_path, rows, end_id):
    output_dir = tmp_path / "token ids"
    write_tokens(
        documents(spark, rows),
        str(output_dir),
        resolve_tokenizer_path(TOKENIZER),
        end_id,
    )
    (output_dir / "00000000-of-a-lost-attempt.svb").write_bytes(b"half a block")
    assert_same_rows(read_tokens(spark, str(output_dir)), expected_rows(rows, end_id))
    with pytest.raises(Refusal, match="exists"):
        write_tokens(
            documents(spark, rows),
            str(output_dir),
            resolve_tokenizer_path(TOKENIZER),
            end_id,
        )


def test_ranks_token_ids_by_corpus_frequency(spark, tmp_path, folders):
    texts = read_document_texts(folders["small"])
    output_dir = tmp_path / "tokens"
    write_tokens(
        documents(spark, texts.items()),
        str(output_dir),
        resolve_tokenizer_path(TOKENIZER),
        end_id=1,
    )
    counts = Counter(
        token
        for ids in reference_token_ids(TOKENIZER, texts.values())
        for token in [*ids, 1]
    )
    sorted_counts = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))
    ranks = spark.read.parquet(str(output_dir / "ranks")).filter("count > 0")
    assert_same_rows(
        ranks, [(rank, *entry) for rank, entry in enumerate(sorted_counts)]
    )
    file_sizes = [path.stat().st_size for path in output_dir.glob("*.svb")]
    assert len(file_sizes) > 1 and sum(file_sizes) < 1.6 * counts.total()


def test_stored_token_ids_reports_offsets_lengths_and_checksums(spark, folders):
    expected = expected_rows(
        list(read_document_texts(folders["small"]).items()), end_id=1
    )
    assert_same_rows(
        stored_token_ids(spark, folders["small"]),
        [(*row[:3], zlib.crc32(row[3])) for row in expected],
    )
