"""Read and write token ids as compact binary files, sorted by ascending document id.

Each id is stored as its corpus frequency rank in Stream VByte, so the 256 most frequent ids take one byte each::

    <folder>/ranks/     Parquet: rank, token_id, count
    <folder>/*.svb      blocks of whole documents
    <folder>/index/     Parquet, written last: file, position, size, n_tokens and start of each block

A block is the :data:`HEADER` followed by, all little-endian: a signed 64-bit id per document, an unsigned 32-bit
token count per document, the control bytes and the data bytes. Each task attempt writes its own file, and only
files listed in the index are part of the dataset, so an executor failure cannot expose a partial block.
"""

import math
import struct
import zlib
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.errors import Refusal
from hooplake.llm import stream_vbyte
from hooplake.llm.arrays import (
    lengths_to_offsets,
    pack_bytes,
    split_batches,
    unpack_bytes,
)
from hooplake.llm.corpus import read_corpus, select_texts, resolve_tokenizer_path
from hooplake.llm.tokens import (
    ENCODING_SLICE_BYTES,
    broadcast_encoder,
    get_vocabulary_size,
)
from hooplake.operators.sequences import with_running_sums
from hooplake.sources.files import Location
from hooplake.sources.scratch import materialize, create_work_folder

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
FILE_TOKENS = 100_000_000
MAGIC = b"SVB1"
# Magic bytes, CRC-32 of the block body, document count, and number of leading documents with a null id.
HEADER = "<4sIII"


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    end_id: int,
    tokens_per_file: int = FILE_TOKENS,
) -> None:
    """Tokenize each document, append ``end_id``, and write the result to a new folder accessible to Arrow.

    A null or empty text yields only ``end_id``, and documents are never split across blocks. Null ids sort first,
    and rows with duplicate ids are all written, in a deterministic order. Extra columns are ignored. Empty input
    produces a readable, empty dataset. Raises :class:`Refusal` if the folder already exists.
    """
    spark = docs.sparkSession
    target = Location.of(spark, folder)
    if target.exists():
        raise Refusal(f"{folder} exists already")
    vocab_size = max(get_vocabulary_size(tokenizer_path), end_id + 1)
    id_dtype = np.dtype("<u2" if vocab_size <= 2**16 else "<u4")

    with create_work_folder(spark) as scratch:
        # The tie-breaker orders rows with the same id and lets a heavily skewed id span multiple files.
        tie_break = F.struct(F.xxhash64("ids"), F.monotonically_increasing_id())
        encoded = _encode_documents(docs, tokenizer_path, end_id, id_dtype).withColumn(
            "tie_break", tie_break
        )
        encoded.write.parquet(str(scratch / "ids"), compression="zstd")
        encoded = spark.read.schema(encoded.schema).parquet(str(scratch / "ids"))

        counts = _count_token_frequencies(encoded, vocab_size, id_dtype)
        rank_to_id = np.argsort(-counts, kind="stable")
        ranks = pa.table(
            {
                "rank": np.arange(vocab_size),
                "token_id": rank_to_id,
                "count": counts[rank_to_id],
            }
        )
        spark.createDataFrame(ranks).coalesce(1).write.parquet(str(target / "ranks"))

        num_files = max(
            math.ceil(counts.sum() / tokens_per_file),
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        sorted_docs = encoded.repartitionByRange(
            num_files, "doc_id", "tie_break"
        ).sortWithinPartitions("doc_id", "tie_break")
        blocks = materialize(
            _write_blocks(
                sorted_docs, str(target), np.argsort(rank_to_id).astype("<u4"), id_dtype
            ),
            scratch,
        )
        index = with_running_sums(
            blocks, [], ["file", "position"], {"end": F.col("n_tokens")}
        )
        index.withColumn("start", F.expr("end - n_tokens")).drop("end").write.parquet(
            str(target / "index")
        )


def _encode_documents(
    docs: DataFrame, tokenizer_path: str | Path, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, limit=ENCODING_SLICE_BYTES):
            ids, offsets = get_encoder().encode(batch["text"], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": pack_bytes(ids.astype(id_dtype), offsets),
                }
            )

    return select_texts(docs).mapInArrow(encode_partition, "doc_id long, ids binary")


def _count_token_frequencies(
    encoded: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> np.ndarray:
    """Count the occurrences of each token id across the corpus."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches(batches, "ids"):
            partial_counts += np.bincount(
                unpack_bytes(batch["ids"])[0].view(id_dtype), minlength=vocab_size
            )
        yield pa.record_batch(
            {
                "token_id": np.flatnonzero(partial_counts),
                "count": partial_counts[partial_counts > 0],
            }
        )

    totals = (
        encoded.select("ids")
        .mapInArrow(count_partition, "token_id long, count long")
        .groupBy("token_id")
        .sum("count")
    )
    token_ids, sums = totals.toArrow().columns
    counts = np.zeros(vocab_size, np.int64)
    counts[token_ids.to_numpy()] = sums.to_numpy()
    return counts


def _write_blocks(
    sorted_docs: DataFrame, folder: str, id_to_rank: np.ndarray, id_dtype: np.dtype
) -> DataFrame:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = split_batches(batches, "ids")
        if (first := next(chunks, None)) is None:
            return
        file_name = f"{TaskContext.get().partitionId():08d}-{uuid4().hex}.svb"
        entries = []
        position = 0
        file_system, root = _file_system(folder)
        with file_system.open_output_stream(f"{root}/{file_name}") as file:
            for chunk in chain([first], chunks):
                data, offsets = unpack_bytes(chunk["ids"])
                ranks = id_to_rank[data.view(id_dtype)]
                size = file.write(
                    pack_block(
                        chunk["doc_id"], np.diff(offsets) // id_dtype.itemsize, ranks
                    )
                )
                entries.append(
                    {
                        "file": file_name,
                        "position": position,
                        "size": size,
                        "n_tokens": len(ranks),
                    }
                )
                position += size
        yield pa.RecordBatch.from_pylist(entries)

    return sorted_docs.mapInArrow(
        write_partition, "file string, position long, size long, n_tokens long"
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and little-endian uint32 ``ids``."""
    source = Location.of(spark, folder)
    rank_to_id = (
        spark.read.parquet(str(source / "ranks"))
        .toArrow()
        .sort_by("rank")["token_id"]
        .to_numpy()
        .astype("<u4")
    )
    folder = str(source)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _file_system(folder)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{root}/{entry['file']}") as file:
                doc_ids, lengths, ranks = unpack_block(
                    file.read_at(entry["size"], entry["position"])
                )
            offsets = lengths_to_offsets(lengths)
            columns = [
                doc_ids,
                entry["start"] + offsets[:-1],
                np.diff(offsets),
                pack_bytes(rank_to_id[ranks], offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    index = spark.read.parquet(str(source / "index"))
    num_partitions = max(1, index.select("file").distinct().count())
    blocks = index.repartitionByRange(num_partitions, "start")
    return blocks.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def pack_block(doc_ids: pa.Array, lengths: np.ndarray, ranks: np.ndarray) -> bytes:
    """Serialize documents into one block. Documents with null ids must come first."""
    parts = [
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        lengths.astype("<u4"),
        *stream_vbyte.encode(ranks),
    ]
    body = b"".join(part.tobytes() for part in parts)
    return (
        struct.pack(HEADER, MAGIC, zlib.crc32(body), len(doc_ids), doc_ids.null_count)
        + body
    )


def unpack_block(block: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Deserialize a block into the arguments of :func:`pack_block`. Raises ``ValueError`` if it is corrupt."""
    magic, checksum, num_docs, null_count = struct.unpack_from(HEADER, block)
    body = np.frombuffer(block, np.uint8, offset=struct.calcsize(HEADER))
    if magic != MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("a block of token ids is damaged")
    doc_ids, lengths, encoded_ranks = np.split(body, [8 * num_docs, 12 * num_docs])
    num_tokens = int(lengths.view("<u4").sum())
    ranks = stream_vbyte.decode(
        *np.split(encoded_ranks, [-(-num_tokens // 4)]), num_tokens
    )
    return (
        pa.array(doc_ids.view("<i8"), mask=np.arange(num_docs) < null_count),
        lengths.view("<u4"),
        ranks,
    )


def _file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus to token files, read them back, and return each document's offset, token count and checksum."""
    folder = str(create_work_folder(spark) / "tokens")
    write_tokens(
        read_corpus(spark, data_dir),
        folder,
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
        END_ID,
    )
    return (
        read_tokens(spark, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
