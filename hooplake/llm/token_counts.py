"""Incrementally maintained token totals by source, language and tokenizer version.

Each batch of changes is aggregated into signed deltas and added to the stored totals. The new totals and
the batch id are committed atomically, so commits are idempotent: a replayed batch is counted exactly once.
"""

import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.errors import Refusal
from hooplake.llm.arrays import slice_texts
from hooplake.llm.corpus import sanitize_text
from hooplake.llm.tokens import ENCODING_SLICE_BYTES, broadcast_encoder
from hooplake.operators.shapes import union_all
from hooplake.sources.scratch import materialize_with_metrics, create_work_folder
from hooplake.sources.warehouse import Table

KEY = ["source", "lang", "tokenizer"]
MEASURES = ["n_documents", "n_tokens", "n_bytes"]
SCHEMA = "source string, lang string, tokenizer string, n_documents bigint, n_tokens bigint, n_bytes bigint"


def get_tokenizer_version(tokenizer_path: str | Path) -> str:
    """Return the file stem plus a content hash, so counts from different vocabulary versions stay separate."""
    return f"{Path(tokenizer_path).stem}@{hashlib.sha256(Path(tokenizer_path).read_bytes()).hexdigest()[:8]}"


def inserted(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Return the count deltas for inserted documents, one row per document.

    A null or empty text counts as a document with zero tokens, and long texts are not truncated. A null ``source``
    or ``lang`` forms its own group. Rows are not deduplicated, and extra columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    @F.arrow_udf("bigint")
    def count_tokens(texts: pa.Array) -> pa.Array:
        chunks = slice_texts(texts, ENCODING_SLICE_BYTES)
        return pa.array(
            np.concatenate(
                [np.diff(get_encoder().encode(texts[chunk])[1]) for chunk in chunks]
            )
        )

    return docs.select(
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        F.lit(get_tokenizer_version(tokenizer_path)).alias("tokenizer"),
        F.lit(1).cast("bigint").alias("n_documents"),
        count_tokens(sanitize_text()).alias("n_tokens"),
        F.octet_length(sanitize_text()).cast("bigint").alias("n_bytes"),
    )


def deleted(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Return the negated count deltas for deleted documents. Rows must hold the values originally counted."""
    return inserted(docs, tokenizer_path).withColumns(
        {name: -F.col(name) for name in MEASURES}
    )


def compute_count_corrections(
    before: DataFrame, after: DataFrame, tokenizer_path: str | Path
) -> DataFrame:
    """Return the count deltas for documents whose text, source or language was updated."""
    return deleted(before, tokenizer_path).unionByName(inserted(after, tokenizer_path))


class TokenCountStore:
    """Stores token totals in a warehouse table. Concurrent writers are not supported."""

    def __init__(self, table: Table):
        self._table = table

    def totals(self) -> DataFrame:
        """Return one row per source, language and tokenizer version that has documents."""
        return self._table.read_or_empty(SCHEMA)

    def has_committed(self, batch_id: str | int) -> bool:
        return any(
            version.origin == _format_origin(batch_id)
            for version in self._table.lineage()
        )

    def commit(self, batch_id: str | int, *deltas: DataFrame) -> bool:
        """Apply signed deltas and return True, or return False without reading them if the batch is already committed.

        An empty batch leaves the totals unchanged. A batch that subtracts counts never added is rejected entirely.
        """
        if self.has_committed(batch_id):
            return False
        summed = (
            union_all([self.totals(), *deltas])
            .groupBy(*KEY)
            .agg(*[F.sum(name).alias(name) for name in MEASURES])
        )
        nonzero_totals = summed.filter(" OR ".join(f"{name} != 0" for name in MEASURES))
        is_invalid = (F.least(*MEASURES) < 0) | (F.col("n_documents") == 0)
        with create_work_folder(self._table.spark) as folder:
            totals, metrics = materialize_with_metrics(
                nonzero_totals, folder, overdrawn=F.count_if(is_invalid)
            )
            if metrics["overdrawn"]:
                raise Refusal(
                    f"batch {batch_id} takes more out of {metrics['overdrawn']} totals than they hold"
                )
            self._table.replace(
                totals, partition_by=None, origin=_format_origin(batch_id)
            )
        return True

    def rollup(self) -> DataFrame:
        """Return the totals plus subtotals per tokenizer version, flagged by ``all_sources``, ``all_langs`` or both."""
        grouping_sets = [
            KEY,
            ["source", "tokenizer"],
            ["lang", "tokenizer"],
            ["tokenizer"],
        ]
        return (
            self.totals()
            .groupingSets(grouping_sets, *KEY)
            .agg(
                (F.grouping("source") == 1).alias("all_sources"),
                (F.grouping("lang") == 1).alias("all_langs"),
                *[F.sum(name).alias(name) for name in MEASURES],
            )
        )


def _format_origin(batch_id: str | int) -> str:
    return f"batch {batch_id}"
