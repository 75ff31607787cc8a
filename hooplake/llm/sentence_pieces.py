"""SentencePiece encoding and decoding. Rows are processed within their partition, without a shuffle."""

from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.errors import InvalidDefinitionError
from hooplake.llm.arrays import SLICE_BYTES, slice_by_size, split_batches
from hooplake.llm.corpus import (
    broadcast_model,
    read_corpus,
    select_texts,
    resolve_tokenizer_path,
)
from hooplake.llm.piece_lattice import PieceModel, find_unsupported_features
from hooplake.llm.tokens import ENCODING_SLICE_BYTES

MODEL = "piece_bpe_32k.model"


def _broadcast_piece_model(
    spark: SparkSession, model_file: str | Path
) -> Callable[[], PieceModel]:
    if unsupported := find_unsupported_features(Path(model_file).read_bytes()):
        raise InvalidDefinitionError(
            f"{model_file} is not supported because of {', '.join(unsupported)}"
        )
    return broadcast_model(spark, model_file, PieceModel)


def encode(docs: DataFrame, model_file: str | Path, verify: bool = False) -> DataFrame:
    """Return ``doc_id`` and the SentencePiece ``ids`` of the full text for each input row.

    Null and empty texts have no ids. Duplicate rows and null ids pass through, and other columns are ignored.
    ``verify`` decodes the ids again and adds a ``round_trips`` column, which is false only for texts containing
    U+2581, since SentencePiece cannot distinguish it from a space.
    """
    get_model = _broadcast_piece_model(docs.sparkSession, model_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, limit=ENCODING_SLICE_BYTES):
            columns = {
                "doc_id": batch["doc_id"],
                "ids": get_model().encode(batch["text"]),
            }
            if verify:
                columns["round_trips"] = pc.equal(
                    get_model().decode(columns["ids"]), batch["text"].cast(pa.binary())
                )
            yield pa.record_batch(columns)

    return select_texts(docs).mapInArrow(
        encode_batches, "doc_id long, ids array<int>" + ", round_trips boolean" * verify
    )


def decode(encoded_df: DataFrame, model_file: str | Path) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``ids`` for each input row.

    A null list decodes to an empty string. Control ids are dropped, null or out-of-range ids decode as the
    unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """
    get_model = _broadcast_piece_model(encoded_df.sparkSession, model_file)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(
                pc.list_value_length(batch["ids"]).fill_null(0).to_numpy(), SLICE_BYTES
            ):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "text": get_model().decode(batch["ids"][chunk]),
                    }
                )

    typed_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<long>")
    )
    return select_texts(typed_df.mapInArrow(decode_batches, "doc_id long, text binary"))


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids and verify that they decode to the original text."""
    encoded_df = encode(
        read_corpus(spark, data_dir),
        resolve_tokenizer_path(MODEL, tokenizer_dir),
        verify=True,
    )
    return encoded_df.select(
        "doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "round_trips"
    )
